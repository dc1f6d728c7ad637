"""Scalar column functions: built-in Spark expressions, no Python UDFs."""

from rsvpflow.functions.text import (join_topics, optional_state, split_topics,
                                     strip_quotes, topic_names)
from rsvpflow.functions.time import (epoch_ms, epoch_ms_to_timestamp, hour_label,
                                     report_bounds, to_utc_datetime, utc_date_of_ms, utc_hour)
from rsvpflow.functions.json import entry_map, rows_to_json

__all__ = [
    "join_topics", "optional_state", "split_topics", "strip_quotes", "topic_names",
    "epoch_ms", "epoch_ms_to_timestamp", "hour_label", "report_bounds", "to_utc_datetime",
    "utc_date_of_ms", "utc_hour",
    "entry_map", "rows_to_json",
]
