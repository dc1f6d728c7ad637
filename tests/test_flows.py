"""Flows over stored tables: answers, layouts, redone days, live reports and the way from feed to reports."""

import json
import os

import pytest
from pyspark.sql import functions as F

from rsvpflow.operators.parse import parse_documents
from rsvpflow.plans import archive_days, flow_sql, log_reports, reports, responses, serving
from rsvpflow.sources.versions import latest_version
from rsvpflow.streaming import flow, live_reports
from tests.conftest import data_root
from tests.fixtures import edge_log
from tests.frames import duckdb_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_responses_answer_every_lookup(spark, folder):
    got = {(r.lookup, r.parameter): json.loads(r.response) for r in responses.lookup_responses(spark, folder).collect()}
    want = {(a, b): json.loads(c) for a, b, c in duckdb_connection(folder).execute(flow_sql.LOOKUP_RESPONSES_SQL).fetchall()}
    assert got == want


def test_groups_lie_in_the_order_of_their_city(spark, folder, scratch_dir):
    placed = responses.groups_by_city_snapshot(spark, folder, f"{scratch_dir}/groups").collect()
    assert sorted((r.city, r.group_id, r.group_name) for r in placed) == sorted(map(tuple, serving.merged_groups(spark, folder).collect()))
    keys = [(r.city.encode(), r.group_id) for r in sorted(placed, key=lambda r: (r.file_no, r.row_no))]
    assert keys == sorted(keys)
    files = {r.file_no for r in placed}
    assert files == set(range(len(files))) and len({(r.file_no, r.row_no) for r in placed}) == len(placed)
    of_city = {}
    for r in placed:
        of_city.setdefault(r.city, []).append(r.file_no)
    assert all(len(set(own)) < len(files) / 2 for own in of_city.values() if 4 * len(own) <= len(placed))


def test_a_redone_day_replaces_itself_only(spark, scratch_dir):
    archive = spark.createDataFrame([("a", "1622851200000"), ("b", "1622937600000"), ("b", "1622937600000"), ("c", None), ("d", "soon")],
                                    "event_id string, ingest_ms string").selectExpr(
        "event_id", "'G' as group_name", "'us' as group_country", "null as group_state", "null as group_topics", "ingest_ms")
    archive_days.store_archive(archive, scratch_dir)
    first = archive_days.read_days(spark, scratch_dir)
    assert rows(first) == rows(archive)
    for _ in range(2):
        archive_days.redo_day(edge_log(spark), scratch_dir, "2021-06-05")  # the day of "a"
        events = sorted(r.event_id for r in archive_days.read_days(spark, scratch_dir).collect())
        assert events == ["b", "b", "c", "d", "e1", "e1", "e1", "e2", "e3", "e4", "e5", "e6", "e7", "e8"]
    assert first.count() == 5 and latest_version(spark, scratch_dir)[0] == 2


def test_live_reports_equal_the_batch_reports_of_any_hour(spark, folder):
    log = spark.read.parquet(f"{folder}/rsvp_log.parquet")
    counts = live_reports.report_counts(log).cache()
    for as_of in ("2026-05-17 20:20:30", "2026-05-14 03:00:00"):
        live = live_reports.reports_of(counts, as_of)
        archive = log_reports.log_archive_rows(log, as_of, 6)
        assert rows(live.where("report = 'query1'").select("code", "n")) == rows(reports.events_per_country_of(archive, as_of))
        assert rows(live.where("report = 'query2'").select("code", "group_names")) == rows(reports.us_groups_by_state_of(archive, as_of))
        assert rows(live.where("report = 'query3'").select("code", "topic", "n")) == rows(reports.top_topic_by_country_of(archive, as_of))


def test_feed_to_reports_counts_every_document_once_however_often_it_runs(spark, folder, scratch_dir):
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    parsed = parse_documents(lines, "line").where("""not corrupt and doc.event.event_id is not null and doc.group.group_name is not null
        and doc.group.group_country is not null and size(doc.group.group_topics) > 0""")
    want = {r.country: r["count"] for r in parsed.groupBy(F.col("doc.group.group_country").alias("country")).count().collect()}
    source = spark.readStream.schema(flow.FEED_SCHEMA).parquet(f"{folder}/{{feed_lines.parquet}}")
    flow.publish_and_archive(source, scratch_dir)  # stopped before the reports
    for _ in range(2):
        got = {r.report: json.loads(r.statistics) for r in flow.feed_to_reports(spark, folder, scratch_dir).collect()}
        assert {k: v for entry in got["query1"] for k, v in entry.items()} == want
        assert set(got) == {"query1", "query2", "query3"} and got["query2"] and got["query3"]
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.select("partition", "offset").distinct().count() == log.count()
    assert spark.read.parquet(f"{scratch_dir}/quarantine").columns[:2] == ["file_name", "line_no"]
