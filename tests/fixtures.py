"""Small hand-written RSVP logs for edge cases.

All names, ids and documents here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rsvpflow.schemas import LOG_SCHEMA

DAY = "2021-06-05"
AS_OF = f"{DAY} 18:20:30"

# rsvp_id, ingest time, event_id, event_name, group_id, group_name, country, state, city, topics
EDGE_ROWS = [
    (1, "11:00:00.000", "e1", "Hike", 1, 'Trail "A"', "us", "OR", "Bend", ["Hiking", "Camping"]),
    (2, "11:00:00.001", "e1", "Hike v2", 1, 'Trail "A"', "us", "OR", "Bend", ["Hiking", "Camping"]),
    (3, "14:30:00.000", "e1", "Hike v2", 1, 'Trail "A"', "us", "OR", "Bend", ["Hiking", "Camping"]),
    (4, "15:00:00.000", "e2", "Walk", 2, "Trail A", "us", "OR", "Bend", ["Walking"]),
    (5, "15:10:00.000", "e3", "Demo", 3, "Coders", "us", "MA", "Cambridge", ["Python"]),
    (6, "15:20:00.000", "e4", "Lunch", 4, "Diners", "gb", None, "Cambridge", ["Food, Wine"]),
    (7, "15:30:00.000", "e5", "Chat", 5, "Nomads", "us", None, "Austin", ["Travel"]),
    (8, "15:40:00.000", "e6", "Quiz", 6, "Pub", "ca", "NL", "St. John's", []),
    (9, "16:00:00.000", "e7", "Lesung", 7, "Leser", "de", None, "Köln", ["Bücher"]),
    (10, "17:00:00.000", "e8", "Sprint", 3, "Coders", "us", "MA", "Cambridge", ["Python"]),
]
EVENT_TIME = 1623000000000


def ts(clock: str, day: str = DAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=timezone.utc)


def document(rsvp_id, event_id, event_name, group_id, group_name, country, state, city,
             topics, event_time=EVENT_TIME) -> dict:
    group = {"group_topics": [{"urlkey": t.lower(), "topic_name": t} for t in topics],
             "group_city": city, "group_country": country, "group_id": group_id,
             "group_name": group_name}
    if state is not None:
        group["group_state"] = state
    event = {"event_name": event_name, "event_id": event_id}
    if event_time is not None:
        event["time"] = event_time
    return {"rsvp_id": rsvp_id, "response": "yes", "event": event, "group": group}


def edge_documents() -> list[tuple[int, datetime, dict]]:
    out = []
    for rsvp_id, clock, eid, ename, gid, gname, country, state, city, topics in EDGE_ROWS:
        etime = None if rsvp_id == 9 else EVENT_TIME
        out.append((rsvp_id, ts(clock), document(rsvp_id, eid, ename, gid, gname, country, state,
                                                 city, topics, etime)))
    return out


def log_frame(spark: SparkSession, records: list[tuple[int, int, datetime, bytes | str]]) -> DataFrame:
    """Log records from ``(partition, offset, timestamp, value)`` tuples."""
    rows = [(v.encode("utf-8") if isinstance(v, str) else v, "all_events", p, o, t)
            for p, o, t, v in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def edge_log(spark: SparkSession) -> DataFrame:
    records = [(0, i, t, json.dumps(doc, ensure_ascii=False))
               for i, (_, t, doc) in enumerate(edge_documents())]
    return log_frame(spark, records)
