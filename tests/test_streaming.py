"""Streams over several log files equal the batch jobs, across a restart and a replay."""

import json
from datetime import timezone
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rsvpflow.operators.flatten import archive_rows, serving_rows
from rsvpflow.plans import serving
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming import archive as stream_archive
from rsvpflow.streaming import hourly, metrics
from rsvpflow.streaming.sinks import run_to_end
from rsvpflow.streaming.tables import ServingTables, start_tables_stream, tables_batch
from tests.fixtures import edge_documents, edge_log

LOG_ARROW = pa.schema([("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                       ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def land(folder, name, records, order):
    """Write one log file; ``order`` fixes the order in which a file stream sees files."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "value": [json.dumps(d, ensure_ascii=False).encode() for _, _, d in records],
        "topic": ["all_events"] * len(records),
        "partition": [0] * len(records),
        "offset": [o for o, _, _ in records],
        "timestamp": [t for _, t, _ in records],
    }, schema=LOG_ARROW)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def records(indexes):
    docs = edge_documents()
    return [(i, docs[i][1], docs[i][2]) for i in indexes]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables_stream(spark, log_dir, tables, run):
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(start_tables_stream(source, tables, f"{run}/checkpoint"))


def test_tables_stream_equals_batch_across_restart(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records([0]), 1)
    land(log_dir, "b.parquet", records(range(1, 5)), 2)
    tables = ServingTables(spark, f"{scratch_dir}/tables", {})
    tables_stream(spark, log_dir, tables, scratch_dir)
    land(log_dir, "c.parquet", records(range(5, 10)), 3)
    tables_stream(spark, log_dir, tables, scratch_dir)   # restart from the checkpoint

    rows = serving_rows(parsed_log(edge_log(spark)))
    assert sorted_rows(tables.table("events_by_id")) == sorted_rows(serving.events_by_id_of(rows))
    assert sorted_rows(tables.table("groups_by_city")) == sorted_rows(serving.groups_by_city_of(rows))
    assert sorted_rows(tables.table("events_by_group")) == sorted_rows(serving.events_by_group_of(rows))
    assert sorted_rows(tables.table("cities_by_country")) == sorted_rows(serving.cities_of(rows))


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records([0]), 1)
    land(log_dir, "b.parquet", records(range(1, 5)), 2)
    tables = ServingTables(spark, f"{scratch_dir}/tables", {})
    tables_stream(spark, log_dir, tables, scratch_dir)
    before = {n: sorted_rows(tables.table(n)) for n in ("events_by_id", "groups_by_city",
                                                          "events_by_group", "cities_by_country")}
    second = spark.read.parquet(f"{log_dir}/b.parquet")
    tables_batch(second, 1, tables, f"{scratch_dir}/rejects")
    after = {n: sorted_rows(tables.table(n)) for n in before}
    assert before == after


def test_first_record_wins_when_it_arrives_late(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records([2, 3]), 1)      # Hike v2 at 14:30 arrives first
    land(log_dir, "b.parquet", records([0, 1]), 2)      # the first record, Hike at 11:00
    prior = {"events_by_id": spark.createDataFrame(
        [("e2", "us", "Bend", 1, "Prior walk", "Trail A", ["Walking"])],
        "event_id string, country string, city string, event_time bigint, event_name string, "
        "group_name string, group_topics array<string>")}
    tables = ServingTables(spark, f"{scratch_dir}/tables", prior)
    tables_stream(spark, log_dir, tables, scratch_dir)
    events = {r.event_id: r.event_name for r in tables.table("events_by_id").collect()}
    assert events == {"e1": "Hike", "e2": "Prior walk"}


def test_archive_stream_equals_batch_and_resumes(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 4)), 1)
    run = scratch_dir
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(stream_archive.start_archive_stream(source, f"{run}/archive", f"{run}/rejects",
                                                   f"{run}/checkpoint"))
    land(log_dir, "b.parquet", records(range(4, 10)), 2)
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(stream_archive.start_archive_stream(source, f"{run}/archive", f"{run}/rejects",
                                                   f"{run}/checkpoint"))
    streamed = stream_archive.read_archive(spark, f"{run}/archive").drop("ingest_date")
    batch = archive_rows(parsed_log(edge_log(spark)))
    assert sorted_rows(streamed.select(*batch.columns)) == sorted_rows(batch)


def test_running_counts_and_metrics_over_several_batches(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 5)), 1)
    land(log_dir, "b.parquet", records(range(5, 10)), 2)
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(hourly.start_hourly_stream(source, f"{scratch_dir}/counts", f"{scratch_dir}/c1"))
    counts = {(r.country, r.hour.astimezone(timezone.utc).hour): r.n for r in hourly.read_hourly(spark, f"{scratch_dir}/counts").collect()}
    assert counts == {("us", 11): 2, ("us", 14): 1, ("us", 15): 3, ("gb", 15): 1,
                      ("de", 16): 1, ("us", 17): 1}
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(metrics.start_metrics_stream(source, f"{scratch_dir}/metrics", f"{scratch_dir}/c2"))
    totals = {r.metric: r.value for r in metrics.metric_totals(
        spark.read.parquet(f"{scratch_dir}/metrics")).collect()}
    assert totals == {"records": 10, "corrupt": 0, "archived": 10, "archive_rejected": 0,
                      "tabled": 10, "table_rejected": 0}
    assert spark.read.parquet(f"{scratch_dir}/metrics").select("batch_id").distinct().count() == 2


def test_latest_start_skips_records_present_at_first_launch(spark, scratch_dir):
    from rsvpflow.sources.log import after_positions, fixed_start_positions
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 5)), 1)
    positions = fixed_start_positions(spark.read.parquet(log_dir), f"{scratch_dir}/positions")
    land(log_dir, "b.parquet", [(o, t, d) for o, t, d in records(range(5, 10))], 2)
    again = fixed_start_positions(spark.read.parquet(log_dir), f"{scratch_dir}/positions")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, positions.collect())) == [(0, 5)]
    source = after_positions(read_log_stream(spark, log_dir), positions)
    tables = ServingTables(spark, f"{scratch_dir}/tables", {})
    run_to_end(start_tables_stream(source, tables, f"{scratch_dir}/ck"))
    events = sorted(r.event_id for r in tables.table("events_by_id").collect())
    assert events == ["e4", "e5", "e6", "e7", "e8"]


def test_snapshot_equals_the_served_table(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 10)), 1)
    tables = ServingTables(spark, f"{scratch_dir}/tables", {})
    tables_stream(spark, log_dir, tables, scratch_dir)
    tables.snapshot("events_by_id", f"{scratch_dir}/snapshot", files=3)
    snap = spark.read.parquet(f"{scratch_dir}/snapshot")
    assert sorted_rows(snap) == sorted_rows(tables.table("events_by_id"))
    assert snap.where(F.col("event_id") == "e3").count() == 1


def test_late_record_counts_in_its_own_hour_in_a_later_batch(spark, scratch_dir):
    from tests.fixtures import document, ts
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 5)), 1)
    # Made-up late record: sent after the others, stamped 11:30.
    late = document(11, "e1", "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"])
    land(log_dir, "b.parquet", [(20, ts("11:30:00"), late)], 2)
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(hourly.start_hourly_stream(source, f"{scratch_dir}/counts", f"{scratch_dir}/c1"))
    counts = {(r.country, r.hour.astimezone(timezone.utc).hour): r.n for r in hourly.read_hourly(spark, f"{scratch_dir}/counts").collect()}
    assert counts[("us", 11)] == 3
    assert spark.read.parquet(f"{scratch_dir}/counts").select("batch_id").distinct().count() == 2


def test_compacted_archive_holds_the_same_rows(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 5)), 1)
    land(log_dir, "b.parquet", records(range(5, 10)), 2)
    source = read_log_stream(spark, log_dir, max_files_per_trigger=1)
    run_to_end(stream_archive.start_archive_stream(source, f"{scratch_dir}/archive",
                                                   f"{scratch_dir}/rejects", f"{scratch_dir}/ck",
                                                   metrics_path=f"{scratch_dir}/metrics"))
    totals = {r.metric: r.value for r in metrics.metric_totals(
        spark.read.parquet(f"{scratch_dir}/metrics")).collect()}
    assert totals["records"] == 10 and totals["archived"] == 10
    stream_archive.compact_archive(spark, f"{scratch_dir}/archive", f"{scratch_dir}/compact", files=2)
    compact = spark.read.parquet(f"{scratch_dir}/compact")
    original = stream_archive.read_archive(spark, f"{scratch_dir}/archive")
    assert sorted_rows(compact.select(*original.columns)) == sorted_rows(original)


def test_running_counts_resume_after_a_restart(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    land(log_dir, "a.parquet", records(range(0, 5)), 1)
    run_to_end(hourly.start_hourly_stream(read_log_stream(spark, log_dir), f"{scratch_dir}/counts",
                                          f"{scratch_dir}/ck"))
    land(log_dir, "b.parquet", records(range(5, 10)), 2)
    run_to_end(hourly.start_hourly_stream(read_log_stream(spark, log_dir), f"{scratch_dir}/counts",
                                          f"{scratch_dir}/ck"))
    once = f"{scratch_dir}/once"
    run_to_end(hourly.start_hourly_stream(read_log_stream(spark, log_dir), f"{once}/counts", f"{once}/ck"))
    assert sorted_rows(hourly.read_hourly(spark, f"{scratch_dir}/counts")) == \
        sorted_rows(hourly.read_hourly(spark, f"{once}/counts"))


def test_tables_batch_decodes_once_and_aggregates_before_the_shuffle(spark, scratch_dir):
    from rsvpflow.streaming.tables import first_records
    plan = first_records(serving_rows(parsed_log(edge_log(spark))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "partial_min_by" in plan


def test_every_version_is_whole_and_keeps_earlier_keys(spark, scratch_dir):
    from rsvpflow.sources.versions import latest_version, read_folders
    from rsvpflow.streaming.tables import STORED_SCHEMA
    log_dir = f"{scratch_dir}/log"
    tables = ServingTables(spark, f"{scratch_dir}/tables", {})
    before, readers = set(), []
    for order in range(5):
        land(log_dir, f"{order}.parquet", records(range(2 * order, 2 * order + 2)), order + 1)
        tables_stream(spark, log_dir, tables, scratch_dir)
        rows = tables.served().collect()
        events = {r.event_id for r in rows if r.table_name == "events_by_id"}
        cities = {(r.country, r.city) for r in rows if r.table_name == "cities_by_country"}
        groups = {(r.city, r.group_id) for r in rows if r.table_name == "groups_by_city"}
        for r in rows:
            if r.table_name == "events_by_group":
                assert r.event_id in events and (r.country, r.city) in cities and (r.city, r.group_id) in groups
        assert before <= events
        before = events
        readers.append((read_folders(spark, latest_version(spark, tables.root)[1], STORED_SCHEMA), rows))
    version, folders = latest_version(spark, tables.root)
    assert version == 5 and len(folders) < 5  # small folders were merged
    assert readers[0][0].count() == len(readers[0][1])  # a reader of the first version still has it


@pytest.mark.parametrize("batch_writer", ["archive", "tables"])
def test_a_batch_keeps_only_the_fields_it_writes_in_memory(spark, scratch_dir, monkeypatch, batch_writer):
    frame = type(edge_log(spark))
    kept, persist = [], frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    if batch_writer == "archive":
        stream_archive.archive_batch(edge_log(spark), 0, f"{scratch_dir}/archive", f"{scratch_dir}/rejects")
    else:
        tables_batch(edge_log(spark), 0, ServingTables(spark, f"{scratch_dir}/tables", {}), f"{scratch_dir}/rejects")
    assert len(kept) == 1 and "event_id" in kept[0] and not {"doc", "value"} & set(kept[0])
