"""How events were edited, and members whose accepted events clash.

Both follow the order in which documents were changed: ``mtime``, then log time
and position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.functions.time import HOUR_MS
from rsvpflow.operators.parse import field
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.sources.log import read_log

CHANGE_ORDER = ["mtime", "timestamp", "partition", "offset"]
CLASH_MINUTES = 120


def changed_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Of each key's rows in ``order``, the first and those that differ from the row before in ``values``."""
    state = F.struct(*values)
    before = F.lag(state).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != state)).drop("_before")


def event_versions_of(log: DataFrame) -> DataFrame:
    """One row per version of an event's name and time, with the range in which it held.

    An event may have a large share of all records.  Changes are therefore found
    within each hour first, by many tasks; only these rows are compared over the
    whole life of the event.
    """
    records = parsed_log(log).select(
        field("event.event_id").alias("event_id"), field("event.event_name").alias("event_name"),
        field("event.time").alias("event_time"), field("mtime").alias("mtime"), "timestamp", "partition", "offset")
    edits = (records.dropna(subset=["event_id", "event_name", "event_time", "mtime"])
             .withColumn("hour", F.floor(F.col("mtime") / HOUR_MS)))
    values = ["event_name", "event_time"]
    changes = changed_rows(changed_rows(edits, ["event_id", "hour"], CHANGE_ORDER, values), ["event_id"], CHANGE_ORDER, values)
    in_order = Window.partitionBy("event_id").orderBy(*CHANGE_ORDER)
    return changes.select("event_id", F.row_number().over(in_order).alias("version"), *values,
                          F.col("mtime").alias("valid_from_ms"), F.lead("mtime").over(in_order).alias("valid_to_ms"))


def event_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every name and time an event has had, so that members can be told of edits."""
    return event_versions_of(read_log(spark, folder))


def double_bookings_of(log: DataFrame, minutes: int = CLASH_MINUTES) -> DataFrame:
    """Members who accepted two events that start less than ``minutes`` apart.

    A member's latest reply to an event counts, and the latest known start of
    the event.  Starts are dealt into ranges of ``minutes``, so an event only
    meets those of its own range and the next.
    """
    order = F.struct(*CHANGE_ORDER)
    records = (parsed_log(log).where(field("event.event_id").isNotNull())
               .select(field("event.event_id").alias("event_id"), field("event.time").alias("event_time"),
                       field("member.member_id").alias("member_id"), field("response").alias("response"),
                       field("mtime").alias("mtime"), "timestamp", "partition", "offset"))
    starts = (records.where("event_time is not null").groupBy("event_id")
              .agg(F.max_by("event_time", order).alias("event_time")))
    accepted = (records.where("member_id is not null and response in ('yes', 'no')").groupBy("member_id", "event_id")
                .agg(F.max_by("response", order).alias("response")).where("response = 'yes'"))
    span = minutes * 60_000
    booked = accepted.join(starts, "event_id").select("member_id", "event_id", "event_time",
                                                      F.floor(F.col("event_time") / span).alias("range"))
    others = booked.select("member_id", "range", F.col("event_id").alias("other_event_id"),
                           F.col("event_time").alias("other_event_time"))
    first = booked.withColumn("range", F.explode(F.array("range", F.col("range") + 1)))
    return (first.join(others, ["member_id", "range"])
            .where(F.struct("event_time", "event_id") < F.struct("other_event_time", "other_event_id"))
            .where(F.col("other_event_time") - F.col("event_time") < span)
            .select("member_id", "event_id", "other_event_id", "event_time", "other_event_time"))


def double_bookings(spark: SparkSession, folder: str, minutes: int = CLASH_MINUTES) -> DataFrame:
    """Members who accepted two events at nearly the same time, to ask them to free one place."""
    return double_bookings_of(read_log(spark, folder), minutes)
