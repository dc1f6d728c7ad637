"""Lookups answered ahead: from the stored serving tables, for a cache or a search index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.plans.serving import GROUP_KEY, GROUPS_COLUMNS, merged_events, merged_groups
from rsvpflow.session import new_run_folder
from rsvpflow.streaming.tables import stored_tables, write_snapshot

# Files of a key-ordered table, at least: few enough to list, enough for a lookup to skip most.
LEAST_FILES = 16
# Weights of words: how soon repeats stop counting, and how much long texts are held back.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def _event() -> Column:
    return F.struct("event_name", "event_time", "group_topics", "group_name", "city", "country")


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _listed(table: DataFrame, lookup: str, parameter: Column, order: str, item: Column) -> DataFrame:
    """One response per parameter: the list of its items, ascending by ``order``."""
    rows = table.groupBy(parameter.cast("string").alias("parameter")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("order"), item.alias("item")))).alias("rows"))
    return rows.select(F.lit(lookup).alias("lookup"), "parameter", _json(F.transform("rows", lambda row: row["item"])).alias("response"))


def responses_of(cities: DataFrame, events: DataFrame, groups: DataFrame, events_of_groups: DataFrame) -> DataFrame:
    """``(lookup, parameter, response)`` for everything the serving tables can be asked."""
    return reduce(DataFrame.unionByName, [
        _listed(cities.select("country").distinct(), "all_countries", F.lit(""), "country", F.col("country")),
        _listed(cities, "all_cities_by_country", F.col("country"), "city", F.col("city")),
        events.select(F.lit("event_by_id").alias("lookup"), F.col("event_id").alias("parameter"), _json(_event()).alias("response")),
        _listed(groups, "groups_by_city", F.col("city"), "group_id", F.struct("city", "group_name", "group_id")),
        _listed(events_of_groups, "events_by_group", F.col("group_id"), "event_id", _event())])


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible lookup's answer as ready JSON, from the stored serving tables."""
    tables = stored_tables(spark, folder)
    return responses_of(*[spark.read.parquet(f"{tables}/{name}")
                          for name in ("cities_by_country", "events_by_id", "groups_by_city", "events_by_group")])


def with_positions(stored: DataFrame) -> DataFrame:
    """A stored table's rows with ``file_no`` (from 0, among files that hold rows) and ``row_no`` in the file."""
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("row_no"))
    files = rows.select("_file").distinct()  # one row per file
    numbers = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("file_no"))
    return rows.join(numbers, "_file").select(*stored.columns, "file_no", "row_no")


def groups_by_city_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The served groups table in files ordered by city, read back with each row's place."""
    path = path or new_run_folder(spark, "groups-by-city")
    write_snapshot(merged_groups(spark, folder), GROUP_KEY, path, least_files=LEAST_FILES)
    return with_positions(spark.read.parquet(path)).select(*GROUPS_COLUMNS, "file_no", "row_no")


def word_index(events: DataFrame) -> DataFrame:
    """``(word, event_id, weight)``: the words of each event's name, group and topics.

    Weights follow BM25, so rare words count most, and repeats and long texts
    little.  Events are ranked by the sum of their weights for the words sought.
    """
    texts = F.concat(F.array("event_name", "group_name"), F.coalesce("group_topics", F.array().cast("array<string>")))
    joined = F.lower(F.array_join(F.filter(texts, lambda text: text.isNotNull()), "\n"))
    words = F.filter(F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), lambda word: word.rlike(r"[\p{L}\p{N}]"))
    listed = events.select("event_id", words.alias("words"))
    totals = listed.agg(F.count(F.lit(1)).alias("events"), F.avg(F.size("words")).alias("mean"))
    counted = (listed.select("event_id", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("word", "event_id", "length").agg(F.count(F.lit(1)).alias("times")))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("events") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    held_back = REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean"))
    return (counted.join(spread, "word").join(F.broadcast(totals))  # one row
            .select("word", "event_id", (rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + held_back)).alias("weight")))


def event_search(spark: SparkSession, folder: str) -> DataFrame:
    """A ranked word index of all served events, to find them by name, group or topic."""
    path = new_run_folder(spark, "events")
    merged_events(spark, folder).write.parquet(path)
    return word_index(spark.read.parquet(path))
