"""Trailing-window reports over the flattened archive.

Three reports, each over a range of whole hours that ends one hour before the
hour of ``as_of`` and excludes both bounds:

* activity per country: RSVP rows per country over six hours;
* active US groups per state: distinct group names per state over three hours;
* most popular topic per country: the most frequent topic over six hours,
  ties going to the greatest name.

All of them drop rows without topics.  The archive may be the string table
read from CSV (``ingest_ms`` text) or rows flattened from the log
(``ingest_ms`` bigint).  Each report is one Catalyst plan; nothing is
collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.text import split_topics
from rsvpflow.functions.time import (epoch_ms, hour_label, report_bounds,
                                     to_epoch_ms)
from rsvpflow.operators.aggregates import (count_by_key, distinct_set_by_key,
                                           report_envelope, term_frequency_by_key,
                                           top_term_by_key)
from rsvpflow.operators.dimensions import with_country_names, with_state_names
from rsvpflow.operators.filters import filter_country, filter_has_topics, filter_time_window
from rsvpflow.sources.catalog import read_table

# Default run time of the archive reports.
ARCHIVE_AS_OF = "2026-05-10 20:20:30"
# Window lengths in hours: country activity, US groups, popular topics.
COUNTRY_HOURS = 6
STATE_HOURS = 3
TOPIC_HOURS = 6
# The country whose groups the state report covers.
STATE_REPORT_COUNTRY = "us"


def report_rows(archive: DataFrame) -> DataFrame:
    """Archive rows with ``t`` = ingest time in epoch ms (null if not an integer)."""
    return (archive
            .select("event_id", "group_name", "group_country", "group_state", "group_topics",
                    epoch_ms(F.col("ingest_ms")).alias("t"))
            .where(F.col("t").isNotNull()))


def within_days(archive: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The archive without days outside the window, where it is partitioned by ``ingest_date``."""
    if "ingest_date" not in archive.columns:
        return archive
    return archive.where(F.col("ingest_date").between(F.lit(start.date()), F.lit(end.date())))


def window_rows(archive: DataFrame, as_of: datetime | str, hours: int) -> DataFrame:
    """Rows inside the report window that carry topics.

    An archive partitioned by ``ingest_date`` (as the archive stream writes
    it) is pruned to the days the window touches before any file is read.
    """
    start, end = report_bounds(as_of, hours)
    rows = filter_time_window(report_rows(within_days(archive, start, end)), "t", to_epoch_ms(start), to_epoch_ms(end))
    return filter_has_topics(rows, "group_topics")


# --- activity per country --------------------------------------------------

def country_counts(rows: DataFrame, *, distinct_events: bool = False) -> DataFrame:
    counted = count_by_key(rows, "group_country",
                           distinct_of="event_id" if distinct_events else None)
    return counted.withColumnRenamed("group_country", "country")


def events_per_country_of(archive: DataFrame, as_of: datetime | str = ARCHIVE_AS_OF, *,
                          hours: int = COUNTRY_HOURS, distinct_events: bool = False) -> DataFrame:
    """``(country, n)``: rows per country, or distinct events with ``distinct_events``."""
    return country_counts(window_rows(archive, as_of, hours), distinct_events=distinct_events)


def events_per_country(spark: SparkSession, folder: str,
                       as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """RSVP rows per country over the six-hour window of the archive."""
    return events_per_country_of(read_table(spark, folder, "rsvp_archive"), as_of)


def distinct_events_per_country(spark: SparkSession, folder: str,
                                as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Distinct events with RSVPs per country over the six-hour window."""
    return events_per_country_of(read_table(spark, folder, "rsvp_archive"), as_of,
                                 distinct_events=True)


def approx_distinct_events_per_country(spark: SparkSession, folder: str,
                                       as_of: datetime | str = ARCHIVE_AS_OF,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct events per country (HyperLogLog++, relative error ``rsd``).

    One pass with a fixed-size sketch per country and task: no shuffle of
    event ids, for archives where exact distinct counting is too costly.
    """
    rows = window_rows(read_table(spark, folder, "rsvp_archive"), as_of, COUNTRY_HOURS)
    return (rows.groupBy(F.col("group_country").alias("country"))
            .agg(F.approx_count_distinct("event_id", rsd).cast("double").alias("events_estimate")))


def events_per_country_named(spark: SparkSession, folder: str,
                             as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Country activity with the country's full name (the code when unknown)."""
    counts = events_per_country_of(read_table(spark, folder, "rsvp_archive"), as_of)
    named = with_country_names(counts, read_table(spark, folder, "country_codes"))
    return named.select("country", "name", "n")


# --- active US groups per state --------------------------------------------

def us_groups_by_state_of(archive: DataFrame, as_of: datetime | str = ARCHIVE_AS_OF, *,
                          hours: int = STATE_HOURS,
                          country: str = STATE_REPORT_COUNTRY) -> DataFrame:
    """``(state, groups)``: sorted distinct group names per state of one country."""
    rows = filter_country(window_rows(archive, as_of, hours), country)
    return (distinct_set_by_key(rows, "group_state", "group_name", alias="groups")
            .withColumnRenamed("group_state", "state"))


def us_groups_by_state(spark: SparkSession, folder: str,
                       as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Distinct names of US groups with RSVPs per state over three hours."""
    return us_groups_by_state_of(read_table(spark, folder, "rsvp_archive"), as_of)


def us_groups_by_state_named(spark: SparkSession, folder: str,
                             as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """The US groups report with full state names (the code when unknown)."""
    groups = us_groups_by_state_of(read_table(spark, folder, "rsvp_archive"), as_of)
    named = with_state_names(groups, read_table(spark, folder, "state_codes"))
    return named.select("state", "state_name", "groups")


# --- popular topics per country ---------------------------------------------

def topic_lists(rows: DataFrame) -> DataFrame:
    """Rows with ``topics`` as a list: split archive strings, or lists kept whole."""
    if dict(rows.dtypes)["group_topics"].startswith("array"):
        return rows.withColumn("topics", F.col("group_topics"))
    return rows.withColumn("topics", split_topics(F.col("group_topics")))


def topic_counts_of(archive: DataFrame, as_of: datetime | str = ARCHIVE_AS_OF, *,
                    hours: int = TOPIC_HOURS, distinct_events: bool = False) -> DataFrame:
    """``(country, topic, n)`` for every topic of every country in the window."""
    rows = topic_lists(window_rows(archive, as_of, hours))
    freq = term_frequency_by_key(rows, "group_country", "topics",
                                 distinct_of="event_id" if distinct_events else None)
    return freq.withColumnRenamed("group_country", "country")


def top_topic_by_country_of(archive: DataFrame, as_of: datetime | str = ARCHIVE_AS_OF, *,
                            hours: int = TOPIC_HOURS, distinct_events: bool = False) -> DataFrame:
    """``(country, topic, n)``: each country's most frequent topic, ties to the greatest."""
    counts = topic_counts_of(archive, as_of, hours=hours, distinct_events=distinct_events)
    return top_term_by_key(counts, "country")


def top_topic_by_country(spark: SparkSession, folder: str,
                         as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Each country's most frequent topic over RSVP rows in six hours."""
    return top_topic_by_country_of(read_table(spark, folder, "rsvp_archive"), as_of)


def top_topic_by_country_distinct(spark: SparkSession, folder: str,
                                  as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Each country's topic carried by the most distinct events in six hours."""
    return top_topic_by_country_of(read_table(spark, folder, "rsvp_archive"), as_of,
                                   distinct_events=True)


def topic_counts_by_country(spark: SparkSession, folder: str,
                            as_of: datetime | str = ARCHIVE_AS_OF) -> DataFrame:
    """Full topic frequency per country over the six-hour window."""
    return topic_counts_of(read_table(spark, folder, "rsvp_archive"), as_of)


# --- report documents --------------------------------------------------------

def country_document(counts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return report_envelope(counts, "country", ["n"], lambda x: x["n"],
                           hour_label(start), hour_label(end))


def state_document(groups: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return report_envelope(groups, "state", ["groups"], lambda x: x["groups"],
                           hour_label(start), hour_label(end))


def topic_document(top: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return report_envelope(top, "country", ["topic", "n"],
                           lambda x: F.create_map(x["topic"], x["n"]),
                           hour_label(start), hour_label(end))


def report_documents(archive: DataFrame, as_of: datetime | str = ARCHIVE_AS_OF) -> dict[str, DataFrame]:
    """The three report documents, by folder name, as one-row DataFrames."""
    c_start, c_end = report_bounds(as_of, COUNTRY_HOURS)
    s_start, s_end = report_bounds(as_of, STATE_HOURS)
    t_start, t_end = report_bounds(as_of, TOPIC_HOURS)
    return {
        "query1": country_document(events_per_country_of(archive, as_of), c_start, c_end),
        "query2": state_document(us_groups_by_state_of(archive, as_of), s_start, s_end),
        "query3": topic_document(top_topic_by_country_of(archive, as_of), t_start, t_end),
    }
