"""Typed views of the log, the feed files and the string archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.text import optional_state, split_topics
from rsvpflow.functions.time import epoch_ms_to_timestamp
from rsvpflow.operators.flatten import archive_rows, serving_rows
from rsvpflow.operators.parse import (classify, document_columns, parse_documents,
                                      spread_for_decoding)
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.log import read_log


def parsed_log(log: DataFrame) -> DataFrame:
    """Log records with ``corrupt`` and the typed ``doc`` added."""
    records = log.select("partition", "offset", "timestamp", "value")
    return parse_documents(spread_for_decoding(records, ["partition", "offset"]), "value")


def typed_rsvps(log: DataFrame) -> DataFrame:
    """One row per log record: position, record time, corrupt flag, RSVP fields."""
    return parsed_log(log).select(
        "partition", "offset", F.col("timestamp").alias("ingest_ts"), "corrupt",
        *document_columns())


def parse_rsvps(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record decoded into typed RSVP fields; corrupt ones flagged."""
    return typed_rsvps(read_log(spark, folder))


def feed_documents(lines: DataFrame) -> DataFrame:
    """Typed RSVPs of landed feed lines; blank keep-alive lines are skipped."""
    kept = lines.where(F.length(F.btrim(F.col("line"), F.lit(" \t\r\n"))) > 0)
    return parse_documents(spread_for_decoding(kept, ["file_name", "line_no"]), "line")


def feed_rsvps(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed lines as typed RSVP records, corrupt lines flagged."""
    lines = read_table(spark, folder, "feed_lines")
    docs = feed_documents(lines.select("file_name", "line_no", "line"))
    cols = [c for c in document_columns()]
    return docs.select("file_name", "line_no", "corrupt", *cols)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log records refused by the archive or the tables, with the first reason.

    ``archived`` is true when the record still enters the archive and is only
    kept out of the serving tables.
    """
    classified = classify(parsed_log(read_log(spark, folder)))
    return (classified.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", F.col("archivable").alias("archived")))


def log_serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event and group fields of every tabled log record, repeats included."""
    return serving_rows(parsed_log(read_log(spark, folder)))


def log_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened archive rows the log yields, with their log positions."""
    return archive_rows(parsed_log(read_log(spark, folder)))


def type_archive(archive: DataFrame) -> DataFrame:
    """Type the string archive, keeping every row.

    ``ingest_ts`` is ``ingest_ms`` read as whole epoch milliseconds (null if not
    an integer); ``topics`` splits the joined names on ``", "`` exactly; an
    empty state becomes null.
    """
    return archive.select(
        "event_id", "group_name", "group_country",
        optional_state(F.col("group_state")).alias("group_state"),
        split_topics(F.col("group_topics")).alias("topics"),
        epoch_ms_to_timestamp(F.col("ingest_ms")).alias("ingest_ts"),
    )


def archive_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The archive table with typed ingest time and split topic lists."""
    return type_archive(read_table(spark, folder, "rsvp_archive"))
