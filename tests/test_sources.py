"""Landed feed files and the command line."""

import json
import os

from rsvpflow.__main__ import main
from rsvpflow.plans.ingest import feed_documents
from rsvpflow.sources.feed import read_feed_files
from rsvpflow.sources.reports_io import read_reports
from tests.conftest import data_root
from tests.fixtures import document


def test_feed_files_are_numbered_by_line(spark, scratch_dir):
    # Made-up feed file: documents, keep-alive lines, a carriage return and a cut-off last line.
    doc = json.dumps(document(1, "e1", "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"]))
    path = os.path.join(scratch_dir, "feed")
    os.makedirs(path)
    with open(os.path.join(path, "rsvps-0.jsonl"), "w", newline="") as f:
        f.write(f"{doc}\n\n \n{doc}\r\n{doc[:20]}")
    with open(os.path.join(path, "rsvps-1.jsonl"), "w", newline="") as f:
        f.write(f"{doc}\n")
    lines = read_feed_files(spark, path)
    got = sorted((os.path.basename(r.file_name), r.line_no) for r in lines.collect())
    assert got == [("rsvps-0.jsonl", i) for i in range(5)] + [("rsvps-1.jsonl", 0)]
    docs = feed_documents(lines).collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, r.corrupt) for r in docs) == [
        ("rsvps-0.jsonl", 0, False), ("rsvps-0.jsonl", 3, False), ("rsvps-0.jsonl", 4, True),
        ("rsvps-1.jsonl", 0, False)]


def test_run_reports_command(spark, scratch_dir):
    archive = os.path.join(data_root(), "sf0.01", "rsvp_archive.parquet")
    out = os.path.join(scratch_dir, "reports")
    main(["run-reports", archive, out, "--as-of", "2026-05-10T20:20:30"])
    docs = {r.report: json.loads(r.document) for r in read_reports(spark, out).collect()}
    assert set(docs) == {"query1", "query2", "query3"}
    assert docs["query1"]["time_start"] == "13:00" and docs["query2"]["time_start"] == "16:00"


def test_stream_commands_run_once(spark, scratch_dir):
    from rsvpflow.streaming.archive import read_archive
    from rsvpflow.streaming.tables import ServingTables, prior_tables
    folder = os.path.join(data_root(), "sf0.01")
    log = os.path.join(folder, "{rsvp_log.parquet}")
    main(["stream-archive", log, f"{scratch_dir}/archive", f"{scratch_dir}/ck1", "--once"])
    assert read_archive(spark, f"{scratch_dir}/archive").count() == 2689
    main(["stream-tables", log, folder, f"{scratch_dir}/tables", f"{scratch_dir}/ck2", "--once",
          "--starting", "earliest"])
    tables = ServingTables(spark, f"{scratch_dir}/tables", prior_tables(spark, folder))
    assert tables.table("events_by_id").count() == 666
    assert spark.read.parquet(f"{scratch_dir}/tables_rejects").count() == 15


def test_stream_tables_command_starting_at_latest_skips_the_landed_log(spark, scratch_dir):
    from rsvpflow.streaming.tables import ServingTables, prior_tables
    folder = os.path.join(data_root(), "sf0.01")
    log = os.path.join(folder, "{rsvp_log.parquet}")
    main(["stream-tables", log, folder, f"{scratch_dir}/tables", f"{scratch_dir}/ck", "--once"])
    tables = ServingTables(spark, f"{scratch_dir}/tables", prior_tables(spark, folder))
    prior = spark.read.parquet(os.path.join(folder, "prior_events.parquet")).count()
    assert tables.table("events_by_id").count() == prior


def test_feed_publisher_stream(spark, scratch_dir):
    from rsvpflow.sources.feed import read_feed_stream
    from rsvpflow.streaming.publish import start_feed_publisher
    from rsvpflow.streaming.sinks import run_to_end
    # Made-up landed feed: two documents, a keep-alive line and a cut-off line.
    doc = json.dumps(document(1, "e1", "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"]))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "rsvps-0.jsonl"), "w") as f:
        f.write(f"{doc}\n \n{doc}\n{doc[:25]}\n")
    query = start_feed_publisher(read_feed_stream(spark, landing), f"{scratch_dir}/log",
                                 f"{scratch_dir}/ck", quarantine=f"{scratch_dir}/quarantine")
    run_to_end(query)
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.count() == 2 and {r.topic for r in log.collect()} == {"all_events"}
    assert json.loads(bytes(log.collect()[0].value)) == json.loads(doc)
    assert len({(r.partition, r.offset) for r in log.collect()}) == 2 and log.where("timestamp is null").count() == 0
    assert [r.line_no for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == [3]


def test_published_feed_streams_into_the_archive(spark, scratch_dir):
    from rsvpflow.sources.feed import read_feed_stream
    from rsvpflow.sources.log import read_log_stream
    from rsvpflow.streaming.archive import start_archive_stream
    from rsvpflow.streaming.publish import start_feed_publisher
    from rsvpflow.streaming.sinks import run_to_end
    # Made-up landed feed of one document per file.
    os.makedirs(f"{scratch_dir}/landing")
    for i in range(3):
        with open(f"{scratch_dir}/landing/rsvps-{i}.jsonl", "w") as f:
            f.write(json.dumps(document(i, f"e{i}", "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"])) + "\r\n")
    feed = read_feed_stream(spark, f"{scratch_dir}/landing", max_files_per_trigger=1)
    run_to_end(start_feed_publisher(feed, f"{scratch_dir}/log", f"{scratch_dir}/ck"))
    run_to_end(start_archive_stream(read_log_stream(spark, f"{scratch_dir}/log"), f"{scratch_dir}/archive",
                                    f"{scratch_dir}/rejects", f"{scratch_dir}/ck2"))
    archived = spark.read.parquet(f"{scratch_dir}/archive")
    assert archived.where("ingest_ms is not null").count() == 3


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, scratch_dir):
    for name, count in (("a", 400), ("b", 3)):
        with open(f"{scratch_dir}/{name}.txt", "w") as f:
            f.writelines(f"{i}\n" for i in range(count))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = read_feed_files(spark, f"{scratch_dir}/*.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 403 and all(r.line == str(r.line_no) for r in rows)


def test_run_reports_from_a_csv_archive(spark, scratch_dir):
    from rsvpflow.sources.archive_csv import write_archive_csv
    folder = os.path.join(data_root(), "sf0.01")
    archive = spark.read.parquet(os.path.join(folder, "rsvp_archive.parquet"))
    write_archive_csv(archive, f"{scratch_dir}/csv")
    main(["run-reports", f"{scratch_dir}/csv", f"{scratch_dir}/from_csv", "--as-of",
          "2026-05-10T20:20:30", "--format", "csv"])
    main(["run-reports", os.path.join(folder, "rsvp_archive.parquet"), f"{scratch_dir}/from_parquet",
          "--as-of", "2026-05-10T20:20:30"])
    from_csv = {r.report: json.loads(r.document) for r in read_reports(spark, f"{scratch_dir}/from_csv").collect()}
    from_parquet = {r.report: json.loads(r.document)
                    for r in read_reports(spark, f"{scratch_dir}/from_parquet").collect()}
    assert from_csv == from_parquet and len(from_csv) == 3
