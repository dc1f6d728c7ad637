"""Reports computed straight from the message log, or from archive and log together.

The log is filtered on its record timestamp before any JSON is decoded: the
range predicate reaches the Parquet scan (or the Kafka offsets by time), so
only the records of the report window are parsed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import report_bounds
from rsvpflow.operators.aggregates import term_frequency_by_key, top_term_by_key
from rsvpflow.operators.flatten import archive_rows
from rsvpflow.operators.parse import archivable, field
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.plans.report_jobs import stored_documents
from rsvpflow.plans.reports import (COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS, country_counts,
                                    report_documents, window_rows, within_days)
from rsvpflow.functions.text import topic_names
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.log import read_log
from rsvpflow.sources.reports_io import write_reports

# Default run time of the reports over the log.
LOG_AS_OF = "2026-05-17 20:20:30"
# Default run time of the report spanning the end of the archive and the log.
HISTORY_AS_OF = "2026-05-11 06:20:30"


def log_window(log: DataFrame, as_of: datetime | str, hours: int) -> DataFrame:
    """Log records strictly inside the report window, by record timestamp."""
    start, end = report_bounds(as_of, hours)
    return log.where((F.col("timestamp") > F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def log_archive_rows(log: DataFrame, as_of: datetime | str, hours: int) -> DataFrame:
    """Archive rows of the archivable log records of the window."""
    return archive_rows(parsed_log(log_window(log, as_of, hours)), keep_position=False)


def run_reports_from_log(spark: SparkSession, folder: str, as_of: datetime | str = LOG_AS_OF,
                         output_folder: str | None = None) -> DataFrame:
    """The three reports over the log without an archive; stored and returned."""
    hours = max(COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS)
    rows = log_archive_rows(read_log(spark, folder), as_of, hours)
    out = output_folder or new_run_folder(spark, "log-reports")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_reports(report_documents(rows, as_of), out)
    finally:
        rows.unpersist()
    return stored_documents(spark, out)


def top_topic_by_country_unsplit(spark: SparkSession, folder: str,
                                 as_of: datetime | str = LOG_AS_OF) -> DataFrame:
    """Each country's most frequent topic from the log's lists, names kept whole."""
    records = archivable(parsed_log(log_window(read_log(spark, folder), as_of, TOPIC_HOURS)))
    rows = (records.select(field("group.group_country").alias("country"),
                           topic_names(field("group.group_topics")).alias("topics"))
            .where(F.size("topics") > 0))
    return top_term_by_key(term_frequency_by_key(rows, "country", "topics"), "country")


def events_per_country_all_history(spark: SparkSession, folder: str,
                                   as_of: datetime | str = HISTORY_AS_OF) -> DataFrame:
    """Country activity over a window that spans the archive's end and the log's start.

    Archive rows and log rows are added together, never deduplicated.
    """
    archive = within_days(read_table(spark, folder, "rsvp_archive"), *report_bounds(as_of, COUNTRY_HOURS)).select(
        "event_id", "group_name", "group_country", "group_state", "group_topics",
        F.col("ingest_ms").try_cast("bigint").alias("ingest_ms"))
    from_log = log_archive_rows(read_log(spark, folder), as_of, COUNTRY_HOURS)
    rows = archive.unionByName(from_log)
    return country_counts(window_rows(rows, as_of, COUNTRY_HOURS))
