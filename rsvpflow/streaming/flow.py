"""From landed feed lines to reports: publish, archive and report as one flow.

Each step resumes from its own checkpoint below the flow's folder and reads what
the step before has finished.  So a flow that was stopped anywhere can be run
again, and every line is published, archived and counted once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import to_utc_datetime
from rsvpflow.plans.report_jobs import read_stored_statistics, store_reports
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming.archive import read_archive, start_archive_stream
from rsvpflow.streaming.publish import start_feed_publisher
from rsvpflow.streaming.sinks import read_folder, run_to_end

FEED_SCHEMA = "file_name string, line_no bigint, line string"


def publish_and_archive(feed_stream: DataFrame, root: str) -> None:
    """Publish new feed lines to ``log`` below ``root`` and archive what is new in the log.

    Lines that are not one JSON object go to ``quarantine``, and records that
    can't be archived to ``rejects``, with the reason.
    """
    spark = feed_stream.sparkSession
    run_to_end(start_feed_publisher(feed_stream, f"{root}/log", f"{root}/_published", quarantine=f"{root}/quarantine"))
    run_to_end(start_archive_stream(read_log_stream(spark, f"{root}/log"), f"{root}/archive", f"{root}/rejects", f"{root}/_archived"))


def report_on_all(spark: SparkSession, root: str) -> None:
    """Store the reports over the windows that end with the first whole hour after the last record."""
    last = read_folder(spark, f"{root}/log", "timestamp timestamp").agg(F.unix_millis(F.max("timestamp")).alias("ms")).first().ms
    after = to_utc_datetime("1970-01-01") + timedelta(hours=(last or 0) // 3_600_000 + 1)
    store_reports(read_archive(spark, f"{root}/archive"), f"{root}/reports", after + timedelta(hours=1))


def feed_to_reports(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the flow over the folder's feed lines; ``(report, statistics)`` of the stored reports."""
    root = work or new_run_folder(spark, "feed-to-reports")
    lines = spark.readStream.schema(FEED_SCHEMA).parquet(table_stream_path(folder, "feed_lines"))
    publish_and_archive(lines, root)
    report_on_all(spark, root)
    return read_stored_statistics(spark, f"{root}/reports").select("report", "statistics")
