"""String and list helpers for group names and topic lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator the archive uses between topic names.
TOPIC_SEPARATOR = ", "


def strip_quotes(c: Column) -> Column:
    """Delete every double quote, as the archive does for names."""
    return F.replace(c, F.lit('"'), F.lit(""))


def topic_names(topics: Column, *, strip: bool = False) -> Column:
    """``topic_name`` of each topic struct, keeping list order and repeats."""
    if strip:
        return F.transform(topics, lambda t: strip_quotes(t["topic_name"]))
    return F.transform(topics, lambda t: t["topic_name"])


def join_topics(names: Column) -> Column:
    """Join topic names with the archive separator; ``[]`` gives ``""``."""
    return F.array_join(names, TOPIC_SEPARATOR)


def split_topics(joined: Column) -> Column:
    """Split an archived topic string on the exact two-character separator.

    No trimming, so a name holding the separator becomes two names.  A null or
    empty string gives an empty list.
    """
    return (F.when(F.coalesce(F.length(joined), F.lit(0)) == 0,
                   F.array().cast("array<string>"))
            .otherwise(F.split(joined, TOPIC_SEPARATOR, -1)))


def optional_state(state: Column) -> Column:
    """A state that is absent, null or empty becomes null."""
    return F.nullif(state, F.lit(""))
