"""Code-to-name lookups against small dictionaries.

A dictionary is broadcast only after its size has been checked against a
row bound; past the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dictionary (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``.

    The check reads at most ``max_rows + 1`` rows.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def with_names(facts: DataFrame, codes: DataFrame, code_of: Column, *, alias: str,
               fallback: Column | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``alias`` = the dictionary name whose code equals ``code_of``.

    ``codes`` is any ``(code, name)`` DataFrame with unique codes.  Unmatched
    rows get ``fallback`` (or null).
    """
    dim = sized_broadcast(codes.select(F.col("code").alias("_code"), F.col("name").alias("_name")),
                          max_rows)
    joined = facts.join(dim, code_of == F.col("_code"), "left")
    name = F.col("_name") if fallback is None else F.coalesce(F.col("_name"), fallback)
    return joined.withColumn(alias, name).drop("_code", "_name")


def with_country_names(facts: DataFrame, countries: DataFrame, country: str = "country", *,
                       alias: str = "name", fall_back_to_code: bool = True,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Country names; the data's lower-case codes are matched upper-cased."""
    fallback = F.col(country) if fall_back_to_code else None
    return with_names(facts, countries, F.upper(F.col(country)), alias=alias, fallback=fallback,
                      max_rows=max_rows)


def with_state_names(facts: DataFrame, states: DataFrame, state: str = "state", *,
                     alias: str = "state_name", fall_back_to_code: bool = True,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """US state names; codes match exactly.  Kept apart from countries: CA is both."""
    fallback = F.col(state) if fall_back_to_code else None
    return with_names(facts, states, F.col(state), alias=alias, fallback=fallback,
                      max_rows=max_rows)
