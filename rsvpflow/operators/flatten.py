"""Flattening parsed records into archive rows and serving-table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import join_topics, optional_state, strip_quotes, topic_names
from rsvpflow.operators.parse import archivable, field, tabled

ARCHIVE_COLUMNS = ["event_id", "group_name", "group_country", "group_state",
                   "group_topics", "ingest_ms"]


def archive_fields() -> list[Column]:
    """What the archive holds of a parsed record, but for its position.

    Quotes are removed from the group and topic names, topic names are joined
    with ``", "`` (an empty list gives ``""``), an absent or empty state becomes
    null and ``ingest_ms`` is the log record time in epoch milliseconds.
    """
    return [
        field("event.event_id").alias("event_id"),
        strip_quotes(field("group.group_name")).alias("group_name"),
        field("group.group_country").alias("group_country"),
        optional_state(field("group.group_state")).alias("group_state"),
        join_topics(topic_names(field("group.group_topics"), strip=True)).alias("group_topics"),
        F.unix_millis(F.col("timestamp")).alias("ingest_ms"),
    ]


def archive_rows(parsed: DataFrame, *, keep_position: bool = True) -> DataFrame:
    """One flattened archive row per archivable record (see :func:`archive_fields`)."""
    position = [F.col("partition"), F.col("offset")] if keep_position else []
    return archivable(parsed).select(*position, *archive_fields())


def serving_fields() -> list[Column]:
    """What the serving tables need of a parsed record, values as sent.

    Group names keep their quotes and topics stay a list in document order.
    ``partition``, ``offset``, ``ingest_ts`` and ``rsvp_id`` are kept so that
    first-write-wins can be decided under a total order.
    """
    return [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ingest_ts"),
        field("rsvp_id").alias("rsvp_id"),
        field("event.event_id").alias("event_id"),
        field("event.event_name").alias("event_name"),
        field("event.time").alias("event_time"),
        field("group.group_id").alias("group_id"),
        field("group.group_name").alias("group_name"),
        field("group.group_country").alias("country"),
        field("group.group_city").alias("city"),
        topic_names(field("group.group_topics")).alias("group_topics"),
    ]


def serving_rows(parsed: DataFrame) -> DataFrame:
    """The event and group fields of each tabled record (see :func:`serving_fields`)."""
    return tabled(parsed).select(*serving_fields())
