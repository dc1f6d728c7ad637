"""JSON shaping of result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a null key in a report entry: JSON keys cannot be null.
NULL_KEY = "unknown"


def entry_map(key: Column, value: Column) -> Column:
    """A single-key JSON object ``{key: value}``; a null key becomes ``unknown``."""
    return F.create_map(F.coalesce(key, F.lit(NULL_KEY)), value)


def rows_to_json(*cols: str | Column) -> Column:
    """A JSON object of the given columns, writing nulls instead of dropping them."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
