"""Round trips: feed -> log -> parse, stored reports -> read, and invariances."""

import json
import os

from pyspark.sql import functions as F

from rsvpflow.plans import report_jobs, reports
from rsvpflow.plans.ingest import feed_documents, typed_rsvps
from rsvpflow.operators.parse import document_columns
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.reports_io import read_reports
from rsvpflow.streaming.publish import classify_lines, publish
from tests.conftest import data_root

FOLDER_NAME = "sf0.01"


def folder():
    return os.path.join(data_root(), FOLDER_NAME)


def test_published_feed_parses_back_to_the_same_documents(spark, scratch_dir):
    lines = read_table(spark, folder(), "feed_lines")
    classified = classify_lines(lines)
    publish(classified, scratch_dir + "/log")
    log = spark.read.parquet(scratch_dir + "/log")
    fields = [c for c in typed_rsvps(log).columns
              if c not in ("partition", "offset", "ingest_ts", "corrupt")]
    from_log = typed_rsvps(log).where(~F.col("corrupt")).select(*fields)
    from_feed = (feed_documents(lines).where(~F.col("corrupt"))
                 .select(*document_columns()).select(*fields))
    assert from_log.exceptAll(from_feed).count() == 0
    assert from_feed.exceptAll(from_log).count() == 0
    assert classified.where("published").count() == log.count()
    publish(classified, scratch_dir + "/log")
    assert (spark.read.parquet(scratch_dir + "/log").select("partition", "offset").distinct().count()
            == 2 * log.where("batch_id = 0").count())


def test_stored_reports_read_back_as_written(spark, scratch_dir):
    out = scratch_dir + "/reports"
    written = {r.report: r.document for r in report_jobs.run_reports(spark, folder(), output_folder=out).collect()}
    docs = reports.report_documents(read_table(spark, folder(), "rsvp_archive"))
    for name, df in docs.items():
        assert json.loads(written[name]) == json.loads(df.collect()[0].document)
    served = {r.report: r for r in report_jobs.read_stored_statistics(spark, out).collect()}
    for name, doc in written.items():
        assert json.loads(served[name].statistics) == json.loads(doc)["statistics"]


def test_report_reader_keeps_the_last_non_blank_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "query1")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write('{"time_start":"1:00","time_end":"7:00","statistics":[]}\n\n'
                '{"time_start":"2:00","time_end":"8:00","statistics":[{"us":1}]}\n \n')
    got = read_reports(spark, scratch_dir, ["query1"]).collect()
    assert len(got) == 1 and json.loads(got[0].document)["time_start"] == "2:00"


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    archive = read_table(spark, folder(), "rsvp_archive")
    shuffled = archive.repartition(7).orderBy(F.rand(seed=3))
    for fn in (reports.events_per_country_of, reports.top_topic_by_country_of,
               reports.us_groups_by_state_of):
        a = sorted(map(repr, fn(archive).collect()))
        b = sorted(map(repr, fn(shuffled).collect()))
        assert a == b, fn.__name__


def test_country_counts_sum_to_the_kept_rows(spark):
    archive = read_table(spark, folder(), "rsvp_archive")
    counts = reports.events_per_country_of(archive)
    kept = reports.window_rows(archive, reports.ARCHIVE_AS_OF, reports.COUNTRY_HOURS)
    assert counts.agg(F.sum("n")).collect()[0][0] == kept.count()
