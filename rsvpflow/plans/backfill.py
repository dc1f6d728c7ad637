"""Backfills: every report for every whole hour of the archive.

A row at time ``t`` belongs to the window ending at hour ``E`` when
``E - L < t < E`` (``L`` the window length).  For a row strictly inside hour
``h`` that is ``E`` in ``h+1 .. h+L``; for a row exactly on hour ``h`` it is
``h+1 .. h+L-1``.  Rows are first aggregated per (hour, on-the-hour flag,
key), which shrinks the data to one row per key and hour; only those partial
results are fanned out to the ``L`` windows and summed.  The cost is one pass
over the archive whatever the number of hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import HOUR_MS, in_timestamp_range
from rsvpflow.operators.aggregates import top_term_by_key
from rsvpflow.operators.filters import filter_country, filter_has_topics
from rsvpflow.plans.reports import (COUNTRY_HOURS, STATE_HOURS, STATE_REPORT_COUNTRY,
                                    TOPIC_HOURS, report_rows, topic_lists)
from rsvpflow.sources.catalog import read_table


def hour_parts(rows: DataFrame) -> DataFrame:
    """Add ``_hour`` (hour index) and ``_on_hour`` (t falls exactly on it)."""
    return (rows.withColumn("_hour", F.floor(F.col("t") / F.lit(HOUR_MS)))
            .withColumn("_on_hour", (F.col("t") % F.lit(HOUR_MS)) == 0))


def window_ends(hours: int) -> Column:
    """Window-end hour indexes a partial row contributes to."""
    last = F.when(F.col("_on_hour"), F.lit(hours - 1)).otherwise(F.lit(hours))
    return F.explode(F.sequence(F.col("_hour") + 1, F.col("_hour") + last))


def hour_timestamp(hour_index: Column) -> Column:
    return F.timestamp_millis(hour_index * F.lit(HOUR_MS))


def report_rows_with_topics(archive: DataFrame) -> DataFrame:
    rows = report_rows(archive).where(in_timestamp_range(F.col("t")))
    return hour_parts(filter_has_topics(rows, "group_topics"))


def events_per_country_hourly_of(archive: DataFrame, hours: int = COUNTRY_HOURS) -> DataFrame:
    """``(window_end, country, n)`` for every hour with rows in its window."""
    partial = (report_rows_with_topics(archive)
               .groupBy("_hour", "_on_hour", F.col("group_country").alias("country"))
               .agg(F.count(F.lit(1)).alias("_n")))
    spread = partial.select(window_ends(hours).alias("_end"), "country", "_n")
    return (spread.groupBy("_end", "country").agg(F.sum("_n").alias("n"))
            .select(hour_timestamp(F.col("_end")).alias("window_end"), "country", "n"))


def events_per_country_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The country activity report for every hour of the archive."""
    return events_per_country_hourly_of(read_table(spark, folder, "rsvp_archive"))


def top_topic_by_country_hourly_of(archive: DataFrame, hours: int = TOPIC_HOURS) -> DataFrame:
    """``(window_end, country, topic, n)``: each window's most frequent topic per country."""
    rows = topic_lists(report_rows_with_topics(archive))
    partial = (rows.select("_hour", "_on_hour", F.col("group_country").alias("country"),
                           F.explode("topics").alias("topic"))
               .groupBy("_hour", "_on_hour", "country", "topic")
               .agg(F.count(F.lit(1)).alias("_n")))
    spread = partial.select(window_ends(hours).alias("_end"), "country", "topic", "_n")
    counts = spread.groupBy("_end", "country", "topic").agg(F.sum("_n").alias("n"))
    top = top_term_by_key(counts.withColumn("_key", F.struct("_end", "country")), "_key")
    return top.select(hour_timestamp(F.col("_key._end")).alias("window_end"),
                      F.col("_key.country").alias("country"), "topic", "n")


def top_topic_by_country_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The most-popular-topic report for every hour of the archive."""
    return top_topic_by_country_hourly_of(read_table(spark, folder, "rsvp_archive"))


def us_groups_by_state_hourly_of(archive: DataFrame, hours: int = STATE_HOURS,
                                 country: str = STATE_REPORT_COUNTRY) -> DataFrame:
    """``(window_end, state, groups)``: sorted distinct group names per window and state."""
    rows = filter_country(report_rows_with_topics(archive), country)
    partial = (rows.select("_hour", "_on_hour", F.col("group_state").alias("state"),
                           "group_name").distinct())
    spread = partial.select(window_ends(hours).alias("_end"), "state", "group_name").distinct()
    return (spread.groupBy("_end", "state")
            .agg(F.sort_array(F.collect_list("group_name")).alias("groups"))
            .select(hour_timestamp(F.col("_end")).alias("window_end"), "state", "groups"))


def us_groups_by_state_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The US active-groups report for every hour of the archive."""
    return us_groups_by_state_hourly_of(read_table(spark, folder, "rsvp_archive"))
