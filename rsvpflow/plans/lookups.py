"""Lookups over the maintained serving tables.

Each lookup takes one key (matched exactly, case- and accent-sensitive; quotes
and apostrophes are ordinary characters) or a DataFrame of keys, which is how
they are used in bulk: a semi join instead of one query per key.

With ``tables``, the folder in which a run of the tables stream left its served
tables, a lookup reads the stored table and its key reaches the scan.  Without
it, the table is computed from the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.json import rows_to_json
from rsvpflow.operators.aggregates import distinct_keys
from rsvpflow.operators.dimensions import with_country_names
from rsvpflow.plans.serving import (events_by_group, merged_cities, merged_events,
                                    merged_groups)
from rsvpflow.sources.catalog import read_table

DETAIL_COLUMNS = ["event_name", "event_time", "group_name", "city", "country", "group_topics"]

# Keys the lookups use when none is given.
DEFAULT_COUNTRY = "us"
DEFAULT_EVENT_ID = "haaarbumbq"
DEFAULT_CITY = "Mirzelwenford"
DEFAULT_GROUP_ID = 17000805


def lookup_rows(table: DataFrame, column: str, keys: DataFrame | object) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals the key or is in the key DataFrame.

    One key is an equality filter, which reaches the scan of a stored table;
    a DataFrame of keys (its first column) is a semi join on distinct keys.
    """
    if isinstance(keys, DataFrame):
        key_col = keys.columns[0]
        return table.join(keys.select(F.col(key_col).alias(column)).distinct(), column, "left_semi")
    return table.where(F.col(column) == F.lit(keys))


def _table(spark: SparkSession, folder: str, tables: str | None, name: str,
           compute: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The serving table ``name`` stored below ``tables``, else computed from the folder's log."""
    return spark.read.parquet(f"{tables}/{name}") if tables else compute(spark, folder)


def all_countries(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Every country code that has at least one city in the cities table."""
    return distinct_keys(_table(spark, folder, tables, "cities_by_country", merged_cities), "country")


def cities_in(cities: DataFrame, country: str | DataFrame) -> DataFrame:
    return lookup_rows(cities, "country", country).select("city")


def cities_in_country(spark: SparkSession, folder: str,
                      country: str | DataFrame = DEFAULT_COUNTRY, tables: str | None = None) -> DataFrame:
    """The cities of one country (or of a table of countries)."""
    return cities_in(_table(spark, folder, tables, "cities_by_country", merged_cities), country)


def event_details_of(events: DataFrame, event_id: str | DataFrame) -> DataFrame:
    found = lookup_rows(events, "event_id", event_id)
    extra = ["event_id"] if isinstance(event_id, DataFrame) else []
    return found.select(*extra, *DETAIL_COLUMNS)


def event_details(spark: SparkSession, folder: str,
                  event_id: str | DataFrame = DEFAULT_EVENT_ID, tables: str | None = None) -> DataFrame:
    """Name, time, group, city, country and topics of one event (or a table of ids)."""
    return event_details_of(_table(spark, folder, tables, "events_by_id", merged_events), event_id)


def groups_in_city(spark: SparkSession, folder: str,
                   city: str | DataFrame = DEFAULT_CITY, tables: str | None = None) -> DataFrame:
    """The groups stored for a city name (same-named cities are not told apart)."""
    groups = _table(spark, folder, tables, "groups_by_city", merged_groups)
    return lookup_rows(groups, "city", city).select("city", "group_name", "group_id")


def events_of_group(spark: SparkSession, folder: str,
                    group_id: int | DataFrame = DEFAULT_GROUP_ID, tables: str | None = None) -> DataFrame:
    """All stored events of one group (or of a table of group ids)."""
    events = _table(spark, folder, tables, "events_by_group", events_by_group)
    found = lookup_rows(events, "group_id", group_id)
    extra = ["group_id"] if isinstance(group_id, DataFrame) else []
    return found.select(*extra, "event_id", *DETAIL_COLUMNS)


def rows_of_lookup(table: Callable[[str], DataFrame], question: str, key: str | None = None) -> DataFrame:
    """Answer one of the five lookups; ``table`` gives a serving table by name.

    A question other than ``countries`` needs a key.
    """
    if question == "countries":
        return distinct_keys(table("cities_by_country"), "country")
    if key is None:
        raise ValueError(f"{question} needs a key")
    name, column, columns = {
        "cities": ("cities_by_country", "country", ["city"]),
        "event": ("events_by_id", "event_id", DETAIL_COLUMNS),
        "groups": ("groups_by_city", "city", ["city", "group_name", "group_id"]),
        "events": ("events_by_group", "group_id", ["event_id", *DETAIL_COLUMNS])}[question]
    return lookup_rows(table(name), column, int(key) if column == "group_id" else key).select(*columns)


def event_details_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every maintained event as the JSON object the event lookup serves."""
    events = merged_events(spark, folder)
    document = rows_to_json("event_name", "event_time", "group_topics", "group_name",
                            "city", "country")
    return events.select("event_id", document.alias("document"))


def archive_event_details(spark: SparkSession, folder: str) -> DataFrame:
    """Details of every event id found in the archive; ``found`` marks known ids."""
    keys = (read_table(spark, folder, "rsvp_archive")
            .where(F.col("event_id").isNotNull()).select("event_id").distinct())
    events = merged_events(spark, folder).select("event_id", *DETAIL_COLUMNS,
                                                 F.lit(True).alias("found"))
    joined = keys.join(events, "event_id", "left")
    return joined.select("event_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                         *DETAIL_COLUMNS)


def cities_by_country_named(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: full name, number of cities and the sorted city list."""
    per_country = (merged_cities(spark, folder).select("country", "city").distinct()
                   .groupBy("country")
                   .agg(F.count(F.lit(1)).alias("cities"),
                        F.sort_array(F.collect_list("city")).alias("city_list")))
    named = with_country_names(per_country, read_table(spark, folder, "country_codes"),
                               fall_back_to_code=False)
    return named.select("country", "name", "cities", "city_list")
