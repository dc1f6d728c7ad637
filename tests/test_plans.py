"""Physical plans: pushdown, pruning, broadcast dictionaries, one decode, no Python UDFs."""

import contextlib
import io
import os

import pytest

from rsvpflow.operators.parse import _LENIENT
from rsvpflow.plans import ingest, log_reports, lookups, reports, serving
from rsvpflow.plans.report_jobs import widest_window
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_log_window_reaches_the_parquet_scan(spark, folder):
    text = formatted(log_reports.top_topic_by_country_unsplit(spark, folder))
    assert "GreaterThan(timestamp," in text and "LessThan(timestamp," in text


def test_report_scan_reads_only_the_needed_columns(spark, folder):
    text = formatted(reports.events_per_country(spark, folder))
    assert "ReadSchema: struct<group_country:string,group_topics:string,ingest_ms:string>" in text


def test_each_record_is_decoded_once(spark, folder):
    for df in (ingest.log_rejects(spark, folder), serving.events_by_id(spark, folder),
               lookups.event_details(spark, folder)):
        assert plan(df).count("from_json") == 1


def test_types_are_checked_once_and_not_in_a_filter(spark, folder):
    for df in (ingest.log_rejects(spark, folder), serving.events_by_id(spark, folder)):
        text = plan(df)
        assert text.count("SchemaOfVariant.schemaOfVariant(") == len(_LENIENT)
        assert not [line for line in text.splitlines() if "Filter" in line and "variant" in line.lower()]


def test_dictionaries_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan(reports.events_per_country_named(spark, folder))
    assert "BroadcastHashJoin" in plan(reports.us_groups_by_state_named(spark, folder))


def test_no_python_udfs(spark, folder):
    for df in (reports.top_topic_by_country(spark, folder), serving.events_by_group(spark, folder),
               ingest.parse_rsvps(spark, folder), lookups.cities_by_country_named(spark, folder)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_aggregations_are_partial_before_the_shuffle(spark, folder):
    text = plan(reports.events_per_country(spark, folder))
    assert "partial_count" in text


def test_partitioned_archive_is_pruned_to_the_window_days(spark, folder, scratch_dir):
    from pyspark.sql import functions as F

    from rsvpflow.functions.time import utc_date_of_ms
    archive = spark.read.parquet(os.path.join(folder, "rsvp_archive.parquet"))
    (archive.withColumn("ingest_date", utc_date_of_ms(F.col("ingest_ms").try_cast("bigint")))
     .write.partitionBy("ingest_date").parquet(scratch_dir + "/archive"))
    partitioned = spark.read.parquet(scratch_dir + "/archive")
    df = reports.events_per_country_of(partitioned)
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(ingest_date" in text and "2026-05-10" in text
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, reports.events_per_country_of(archive).collect()))
    stored = formatted(widest_window(partitioned, reports.ARCHIVE_AS_OF))
    assert "PartitionFilters: [isnotnull(ingest_date" in stored and "2026-05-10" in stored


def test_dictionary_past_the_bound_is_not_broadcast(spark, folder):
    from rsvpflow.operators.dimensions import sized_broadcast, with_country_names
    codes = spark.read.parquet(os.path.join(folder, "country_codes.parquet"))
    assert sized_broadcast(codes, max_rows=10) is codes
    facts = reports.events_per_country(spark, folder)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = with_country_names(facts, codes, max_rows=10)
        assert "BroadcastHashJoin" not in plan(joined)
        bounded = with_country_names(facts, codes)
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, bounded.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_building_the_events_table_from_a_position_decodes_nothing(spark, folder):
    from rsvpflow.plans.serving import events_by_id_from_position
    context = spark.sparkContext
    context.setJobGroup("building", "plan only")
    try:
        events_by_id_from_position(spark, folder)
        jobs = context.statusTracker().getJobIdsForGroup("building")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 1  # reading the schema
