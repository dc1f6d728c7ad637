"""Running the three reports for one ``as_of`` and serving what they stored."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import report_bounds, to_epoch_ms
from rsvpflow.operators.filters import filter_time_window
from rsvpflow.plans.reports import (ARCHIVE_AS_OF, COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS,
                                    report_documents, report_rows, within_days)
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.reports_io import read_reports, write_reports

REPORT_NAMES = ("query1", "query2", "query3")


def widest_window(archive: DataFrame, as_of: datetime | str) -> DataFrame:
    """The archive rows that any of the three reports may count."""
    start, end = report_bounds(as_of, max(COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS))
    rows = filter_time_window(report_rows(within_days(archive, start, end)), "t", to_epoch_ms(start), to_epoch_ms(end))
    return rows.withColumn("ingest_ms", F.col("t")).drop("t")


def store_reports(archive: DataFrame, output_folder: str,
                  as_of: datetime | str = ARCHIVE_AS_OF) -> None:
    """Compute the three reports and overwrite ``query1/`` .. ``query3/``.

    The widest window is sliced from the archive once and kept in memory (and
    on disk past memory) while the three reports read it, instead of
    scanning the archive three times.
    """
    sliced = widest_window(archive, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_reports(report_documents(sliced, as_of), output_folder)
    finally:
        sliced.unpersist()


def stored_documents(spark: SparkSession, output_folder: str) -> DataFrame:
    """``(report, time_start, time_end, document)`` of stored report folders."""
    docs = read_reports(spark, output_folder, REPORT_NAMES)
    return docs.select("report",
                       F.get_json_object("document", "$.time_start").alias("time_start"),
                       F.get_json_object("document", "$.time_end").alias("time_end"),
                       "document")


def run_reports(spark: SparkSession, folder: str, as_of: datetime | str = ARCHIVE_AS_OF,
                output_folder: str | None = None) -> DataFrame:
    """Store the three archive reports and return the stored documents."""
    out = output_folder or new_run_folder(spark, "reports")
    store_reports(read_table(spark, folder, "rsvp_archive"), out, as_of)
    return stored_documents(spark, out)


def report_read(spark: SparkSession, folder: str, as_of: datetime | str = ARCHIVE_AS_OF,
                output_folder: str | None = None) -> DataFrame:
    """Stored reports as served: ``(report, time_start, time_end, statistics)``."""
    out = output_folder or new_run_folder(spark, "reports")
    store_reports(read_table(spark, folder, "rsvp_archive"), out, as_of)
    return read_stored_statistics(spark, out)


def read_stored_statistics(spark: SparkSession, output_folder: str) -> DataFrame:
    docs = read_reports(spark, output_folder, REPORT_NAMES)
    return docs.select("report",
                       F.get_json_object("document", "$.time_start").alias("time_start"),
                       F.get_json_object("document", "$.time_end").alias("time_end"),
                       F.get_json_object("document", "$.statistics").alias("statistics"))
