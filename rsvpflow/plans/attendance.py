"""Attendance per event: each RSVP counted once, by its latest reply.

Members change their reply (a later message under the same ``rsvp_id`` flips
yes to no or back) and messages are resent.  The current reply of an RSVP is
the one of its last record under ``(timestamp, partition, offset)``; an event
counts its RSVPs by that reply.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators.parse import archivable, field
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.plans.log_reports import LOG_AS_OF, log_window
from rsvpflow.plans.reports import COUNTRY_HOURS
from rsvpflow.sources.log import read_log

LAST_ORDER = ["timestamp", "partition", "offset"]


def current_replies(log: DataFrame) -> DataFrame:
    """``(rsvp_id, event_id, response)`` from each RSVP's last archivable reply.

    Replies are ordered by the time they were changed, so that an old one that
    is sent again doesn't undo a newer one; log time and position break ties.

    Keyed by ``rsvp_id``: a two-phase ``max_by`` keeps one candidate per RSVP
    and task, so repeated messages collapse before the shuffle.
    """
    rows = (archivable(parsed_log(log))
            .where(field("rsvp_id").isNotNull())
            .select(field("rsvp_id").alias("rsvp_id"),
                    F.struct(field("event.event_id").alias("event_id"),
                             field("response").alias("response")).alias("reply"),
                    F.struct(field("mtime").alias("mtime"), *[F.col(c) for c in LAST_ORDER]).alias("order")))
    return (rows.groupBy("rsvp_id").agg(F.max_by("reply", "order").alias("reply"))
            .select("rsvp_id", "reply.event_id", "reply.response"))


def attendance_of(log: DataFrame) -> DataFrame:
    """``(event_id, rsvps, yes, no)`` per event by current replies."""
    replies = current_replies(log)
    return replies.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rsvps"),
        F.count(F.when(F.col("response") == "yes", 1)).alias("yes"),
        F.count(F.when(F.col("response") == "no", 1)).alias("no"))


def event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Yes and no replies per event in the log, each RSVP counted once by its latest reply."""
    return attendance_of(read_log(spark, folder))


def attendance_by_country_of(log: DataFrame) -> DataFrame:
    """``(country, yes, no)``: RSVPs per country by their latest reply, for events with topics."""
    rows = (archivable(parsed_log(log))
            .where((F.size(field("group.group_topics")) > 0) & field("rsvp_id").isNotNull()
                   & field("response").isin("yes", "no"))
            .select(field("rsvp_id").alias("rsvp_id"),
                    F.struct(field("group.group_country").alias("country"), field("response").alias("response")).alias("reply"),
                    F.struct(field("mtime").alias("mtime"), *LAST_ORDER).alias("order")))
    latest = rows.groupBy("rsvp_id").agg(F.max_by("reply", "order").alias("reply")).select("reply.*")
    return latest.groupBy("country").agg(F.count(F.when(F.col("response") == "yes", 1)).alias("yes"),
                                         F.count(F.when(F.col("response") == "no", 1)).alias("no"))


def event_attendance_by_country(spark: SparkSession, folder: str, as_of: datetime | str = LOG_AS_OF) -> DataFrame:
    """Yes and no replies per country over the six-hour report window of the log."""
    return attendance_by_country_of(log_window(read_log(spark, folder), as_of, COUNTRY_HOURS))
