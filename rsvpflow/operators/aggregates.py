"""Aggregations of the reports and the serving tables.

Every aggregation is two-phase: a partial aggregate runs before the shuffle,
so a hot key (one country may hold a large share of all rows) is reduced
map-side instead of being gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.json import NULL_KEY, entry_map


def count_by_key(df: DataFrame, key: str, *, alias: str = "n",
                 distinct_of: str | None = None) -> DataFrame:
    """Rows per key (null is its own key), or distinct non-null ``distinct_of`` values.

    A distinct count is planned as an aggregate on ``(key, value)`` first, so
    the shuffle spreads a hot key over many tasks.
    """
    measure = F.count(F.lit(1)) if distinct_of is None else F.count_distinct(F.col(distinct_of))
    return df.groupBy(key).agg(measure.alias(alias))


def distinct_set_by_key(df: DataFrame, key: str, value: str, *, alias: str) -> DataFrame:
    """Sorted distinct non-null values per key.

    Pairs are deduplicated first (a shuffle on both columns spreads a hot key),
    so the final gathering only sees distinct values: the size of the result.
    Keys whose values are all null get an empty list.
    """
    pairs = df.select(key, value).distinct()
    return pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.col(value))).alias(alias))


def term_frequency_by_key(df: DataFrame, key: str, terms: str, *, term: str = "topic",
                          alias: str = "n", distinct_of: str | None = None) -> DataFrame:
    """Occurrences of each list element per key, or distinct ``distinct_of`` per term."""
    exploded = df.select(key, F.explode(F.col(terms)).alias(term),
                         *([distinct_of] if distinct_of else []))
    if distinct_of is None:
        return exploded.groupBy(key, term).agg(F.count(F.lit(1)).alias(alias))
    return (exploded.where(F.col(distinct_of).isNotNull())
            .groupBy(key, term).agg(F.count_distinct(F.col(distinct_of)).alias(alias)))


def top_term_by_key(freq: DataFrame, key: str, *, term: str = "topic", n: str = "n") -> DataFrame:
    """The term with the highest count per key; ties go to the greatest term."""
    best = F.max(F.struct(F.col(n).alias("n"), F.col(term).alias("t")))
    return (freq.groupBy(key).agg(best.alias("_best"))
            .select(key, F.col("_best.t").alias(term), F.col("_best.n").alias(n)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(key).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """Keep, for each key, the payload of the row that is least under ``order``.

    ``order`` must be a total order (end it with a unique position) so the
    winner does not depend on arrival order or partitioning.  The winner is
    found with a two-phase ``min_by``: each task keeps one candidate per key.
    """
    pay = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(*[F.col(c) for c in order])
    winner = F.min_by(pay, rank)
    return (df.groupBy(*keys).agg(winner.alias("_w"), F.min(rank).alias("_o"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload],
                    *[F.col(f"_o.{c}").alias(c) for c in order if c not in payload]))


def report_envelope(entries: DataFrame, key: str, value_fields: Sequence[str],
                    build: Callable[[Column], Column], start_label: str,
                    end_label: str) -> DataFrame:
    """Fold report rows into one document row ``(time_start, time_end, document)``.

    ``statistics`` lists single-key objects sorted by key; a null key is
    written ``unknown``.  ``build`` turns a struct of ``value_fields`` into the
    entry's value.  An empty input still yields one document with an empty list.
    """
    item = F.struct(F.coalesce(F.col(key), F.lit(NULL_KEY)).alias("k"),
                    *[F.col(c) for c in value_fields])
    folded = entries.agg(F.sort_array(F.collect_list(item)).alias("_items"))
    stats = F.transform(F.col("_items"), lambda x: entry_map(x["k"], build(x)))
    document = F.to_json(F.struct(F.lit(start_label).alias("time_start"),
                                  F.lit(end_label).alias("time_end"),
                                  stats.alias("statistics")))
    return folded.select(F.lit(start_label).alias("time_start"),
                         F.lit(end_label).alias("time_end"),
                         document.alias("document"))
