"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import duckdb


def normalise(value):
    if isinstance(value, dt.datetime):
        # Spark returns naive local times, DuckDB aware ones: compare as UTC.
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(normalise(tuple(r)) for r in df.collect())


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> collections.Counter:
    return collections.Counter(normalise(tuple(r)) for r in con.execute(sql).fetchall())


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark: {only_left}; only in SQL: {only_right}")
