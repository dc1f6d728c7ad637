"""Schemas of the RSVP document, the message log, the archive and the tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the field that receives the raw text of a record that does not fit
# the document schema.
CORRUPT_FIELD = "_corrupt_record"

TOPIC = T.StructType([
    T.StructField("urlkey", T.StringType()),
    T.StructField("topic_name", T.StringType()),
])

# One RSVP document.  Every field is nullable: the feed may omit any of them,
# and unknown extra fields are ignored.
RSVP_SCHEMA = T.StructType([
    T.StructField("venue", T.StructType([
        T.StructField("venue_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("venue_id", T.LongType()),
    ])),
    T.StructField("visibility", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.IntegerType()),
    T.StructField("member", T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("photo", T.StringType()),
        T.StructField("member_name", T.StringType()),
    ])),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("event", T.StructType([
        T.StructField("event_name", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("event_url", T.StringType()),
    ])),
    T.StructField("group", T.StructType([
        T.StructField("group_topics", T.ArrayType(TOPIC)),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_lon", T.DoubleType()),
        T.StructField("group_urlname", T.StringType()),
        T.StructField("group_state", T.StringType()),
        T.StructField("group_lat", T.DoubleType()),
    ])),
])

# The message log as a Kafka source exposes it.
LOG_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The flattened archive as it is read back from headerless CSV: six strings,
# by position.
ARCHIVE_CSV_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_state", T.StringType()),
    T.StructField("group_topics", T.StringType()),
    T.StructField("ingest_ms", T.StringType()),
])

CITIES_SCHEMA = "country string, city string"
GROUPS_SCHEMA = "city string, group_id bigint, group_name string"
EVENTS_SCHEMA = ("event_id string, country string, city string, event_time bigint, "
                 "event_name string, group_name string, group_topics array<string>")
EVENTS_BY_GROUP_SCHEMA = ("group_id bigint, event_id string, country string, city string, "
                          "event_time bigint, event_name string, group_name string, "
                          "group_topics array<string>")
CODES_SCHEMA = "code string, name string"
