"""Row filters of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_time_window(df: DataFrame, t_ms: Column | str, start_ms: int, end_ms: int) -> DataFrame:
    """Keep ``start < t < end``: both bounds excluded, ``t`` in epoch ms.

    Comparing the bare column keeps the predicate pushable to the scan.
    """
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return df.where((t > F.lit(start_ms)) & (t < F.lit(end_ms)))


def filter_has_topics(df: DataFrame, topics: str = "group_topics") -> DataFrame:
    """Drop rows whose joined topic string (or topic list) is null or empty."""
    c = F.col(topics)
    dtype = df.schema[topics].dataType.typeName()
    return df.where(F.size(c) > 0) if dtype == "array" else df.where(F.length(c) > 0)


def filter_country(df: DataFrame, code: str, column: str = "group_country") -> DataFrame:
    """Keep rows whose country equals ``code`` exactly (case-sensitive)."""
    return df.where(F.col(column) == F.lit(code))
