"""The four first-write-wins serving tables, built in batch from the log.

* cities by country: every ``(country, city)`` pair of a group;
* events by id: the first-seen version of each event;
* groups by city: the first-seen name of each group in each city;
* events by group: the first-seen version of each event of each group.

"First" is the least record under ``(timestamp, rsvp_id, partition, offset)``,
a total order, so the result does not depend on arrival order.  Later edits of
an event or group are ignored.  The *merged* tables add the log's new keys to
a prior state of the table without changing or removing any prior row.  The
streaming job in :mod:`rsvpflow.streaming.tables` maintains the same tables
incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import to_utc_datetime
from rsvpflow.operators.aggregates import first_per_key
from rsvpflow.operators.flatten import serving_rows
from rsvpflow.operators.parse import parse_documents, spread_for_decoding
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.log import read_log

# Total order deciding which record of a key was first.
FIRST_ORDER = ["ingest_ts", "rsvp_id", "partition", "offset"]

EVENT_FIELDS = ["country", "city", "event_time", "event_name", "group_name", "group_topics"]
CITY_KEY = ["country", "city"]
EVENT_KEY = ["event_id"]
GROUP_KEY = ["city", "group_id"]
EVENT_OF_GROUP_KEY = ["group_id", "event_id"]

EVENTS_COLUMNS = ["event_id", *EVENT_FIELDS]
GROUPS_COLUMNS = ["city", "group_id", "group_name"]
EVENTS_BY_GROUP_COLUMNS = ["group_id", "event_id", *EVENT_FIELDS]

# Start of the log a consumer started at the latest offset would see.
LATEST_START = "2026-05-15 00:00:00"


def log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows of every tabled record of the folder's log."""
    return serving_rows(parsed_log(read_log(spark, folder)))


def cities_of(rows: DataFrame) -> DataFrame:
    """Distinct ``(country, city)`` pairs."""
    return rows.select(*CITY_KEY).distinct()


def events_by_id_of(rows: DataFrame) -> DataFrame:
    """One row per event id from its first record."""
    return first_per_key(rows, EVENT_KEY, FIRST_ORDER, EVENT_FIELDS).select(*EVENTS_COLUMNS)


def groups_by_city_of(rows: DataFrame) -> DataFrame:
    """One row per ``(city, group_id)`` with the first-seen group name."""
    return first_per_key(rows, GROUP_KEY, FIRST_ORDER, ["group_name"]).select(*GROUPS_COLUMNS)


def events_by_group_of(rows: DataFrame) -> DataFrame:
    """One row per ``(group_id, event_id)`` from its first record."""
    return (first_per_key(rows, EVENT_OF_GROUP_KEY, FIRST_ORDER, EVENT_FIELDS)
            .select(*EVENTS_BY_GROUP_COLUMNS))


def insert_if_absent(prior: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``prior`` unchanged plus the rows of ``new`` whose key ``prior`` lacks.

    ``new`` must already be unique on ``keys``.  Keys match exactly; the anti
    join shuffles both sides on the key (AQE switches to a broadcast when the
    prior table turns out small).
    """
    fresh = new.join(prior.select(*keys), list(keys), "left_anti")
    return prior.select(*new.columns).unionByName(fresh)


def cities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every (country, city) pair of the groups in tabled log records."""
    return cities_of(log_rows(spark, folder))


def events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen version of every event in the tabled log records."""
    return events_by_id_of(log_rows(spark, folder))


def groups_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen name of every group in every city of the tabled log records."""
    return groups_by_city_of(log_rows(spark, folder))


def events_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen version of every event of every group in the tabled log records."""
    return events_by_group_of(log_rows(spark, folder))


def merged_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Prior cities plus the log's new (country, city) pairs."""
    prior = read_table(spark, folder, "prior_cities").select(*CITY_KEY).distinct()
    return insert_if_absent(prior, cities_by_country(spark, folder), CITY_KEY)


def merged_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Prior groups-by-city plus the first-seen rows of the log's new keys."""
    prior = read_table(spark, folder, "prior_groups").select(*GROUPS_COLUMNS)
    return insert_if_absent(prior, groups_by_city(spark, folder), GROUP_KEY)


def merged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Prior events plus the first-seen version of each new event id."""
    prior = read_table(spark, folder, "prior_events").select(*EVENTS_COLUMNS)
    return insert_if_absent(prior, events_by_id(spark, folder), EVENT_KEY)


def from_position(log: DataFrame, start: datetime | str) -> DataFrame:
    """Records at or after each partition's start position.

    The start position of a partition is its smallest offset whose timestamp
    is at or after ``start``; a partition without one contributes nothing.
    Records past the position are kept whatever their own timestamp.
    """
    start_ts = to_utc_datetime(start)
    positions = (log.where(F.col("timestamp") >= F.lit(start_ts))
                 .groupBy("partition").agg(F.min("offset").alias("_start")))
    # One row per log partition, few enough to send to every task, so the log
    # itself is not shuffled for the join.
    return (log.join(F.broadcast(positions), "partition")
            .where(F.col("offset") >= F.col("_start")).drop("_start"))


def events_by_id_from_position(spark: SparkSession, folder: str,
                               start: datetime | str = LATEST_START) -> DataFrame:
    """The events table built only from records at or after a fixed start position."""
    log = spread_for_decoding(read_log(spark, folder), ["partition", "offset"])
    return events_by_id_of(serving_rows(parse_documents(from_position(log, start), "value")))


def group_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and first-seen name of every group in the tabled records."""
    rows = log_rows(spark, folder)
    first = F.struct(*[F.col(c) for c in FIRST_ORDER])
    return rows.groupBy("group_id").agg(
        F.min_by(F.col("group_name"), first).alias("group_name"),
        F.count_distinct(F.col("event_id")).alias("events"))
