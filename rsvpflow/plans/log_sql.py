"""SQL (DuckDB dialect) stating what the log-based queries return.

The statements read the tables as views named after them and re-state the
document rules independently of the Spark code, so tests can compare the two.
A value is a document when it is valid UTF-8 holding one JSON object, and
corrupt when any field of the RSVP schema has another JSON type.
"""

from __future__ import annotations

# Typed fields of the RSVP document, by JSON path.
LONG_FIELDS = ["rsvp_id", "mtime", "venue.venue_id", "member.member_id", "event.time",
               "group.group_id", "guests"]
DOUBLE_FIELDS = ["venue.lon", "venue.lat", "group.group_lon", "group.group_lat"]
STRING_FIELDS = ["visibility", "response", "venue.venue_name", "member.photo",
                 "member.member_name", "event.event_name", "event.event_id", "event.event_url",
                 "group.group_city", "group.group_country", "group.group_name",
                 "group.group_urlname", "group.group_state"]
OBJECT_FIELDS = ["venue", "member", "event", "group"]


def _type(path: str) -> str:
    return f"json_type(doc, '$.{path}')"


def _ok(path: str, types: str, extra: str = "") -> str:
    return f"coalesce({_type(path)} = 'NULL' OR ({_type(path)} IN ({types}){extra}), true)"


def _type_checks() -> str:
    parts = [_ok(p, "'OBJECT'") for p in OBJECT_FIELDS]
    parts += [_ok(p, "'BIGINT', 'UBIGINT'", f" AND try_cast(doc->>'$.{p}' AS BIGINT) IS NOT NULL")
              for p in LONG_FIELDS]
    parts += [_ok(p, "'BIGINT', 'UBIGINT', 'DOUBLE'") for p in DOUBLE_FIELDS]
    parts += [_ok(p, "'VARCHAR'") for p in STRING_FIELDS]
    parts.append(_ok("group.group_topics", "'ARRAY'"))
    parts.append(
        "coalesce(list_bool_and(list_transform((doc->'$.group.group_topics')::JSON[], "
        "lambda t: json_type(t) = 'NULL' OR (json_type(t) = 'OBJECT' "
        "AND coalesce(json_type(t, '$.topic_name') IN ('VARCHAR', 'NULL'), true) "
        "AND coalesce(json_type(t, '$.urlkey') IN ('VARCHAR', 'NULL'), true)))), true)")
    return "\n      AND ".join(parts)


def document_sql(source: str, text: str, keep: str) -> str:
    """CTEs ``src_doc`` -> ``src_fields`` typing the documents held in ``text``."""
    return f"""src_doc AS (
    SELECT {keep}, CASE WHEN CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END
                        THEN {text}::JSON END AS doc
    FROM {source}
), src_checked AS (
    SELECT *, doc IS NULL OR NOT (
      {_type_checks()}) AS corrupt
    FROM src_doc
), src_fields AS (
    SELECT {keep}, corrupt,
      CASE WHEN NOT corrupt THEN (doc->>'$.rsvp_id')::BIGINT END AS rsvp_id,
      CASE WHEN NOT corrupt THEN (doc->>'$.mtime')::BIGINT END AS mtime,
      CASE WHEN NOT corrupt THEN doc->>'$.response' END AS response,
      CASE WHEN NOT corrupt THEN doc->>'$.event.event_id' END AS event_id,
      CASE WHEN NOT corrupt THEN doc->>'$.event.event_name' END AS event_name,
      CASE WHEN NOT corrupt THEN (doc->>'$.event.time')::BIGINT END AS event_time,
      CASE WHEN NOT corrupt THEN (doc->>'$.group.group_id')::BIGINT END AS group_id,
      CASE WHEN NOT corrupt THEN doc->>'$.group.group_name' END AS group_name,
      CASE WHEN NOT corrupt THEN doc->>'$.group.group_country' END AS group_country,
      CASE WHEN NOT corrupt THEN doc->>'$.group.group_state' END AS group_state,
      CASE WHEN NOT corrupt THEN doc->>'$.group.group_city' END AS group_city,
      CASE WHEN NOT corrupt AND json_type(doc, '$.group.group_topics') = 'ARRAY'
           THEN list_transform((doc->'$.group.group_topics')::JSON[],
                               lambda t: t->>'$.topic_name') END AS topic_names
    FROM src_checked
)"""


# Every log record with its typed fields (``ts`` is the record timestamp).
LOG_FIELDS_CTE = "WITH log_text AS (\n    SELECT \"partition\", \"offset\", \"timestamp\" AS ts, " \
    "try(decode(value)) AS txt FROM rsvp_log\n), " + \
    document_sql("log_text", "txt", "\"partition\", \"offset\", ts").replace("src_", "log_")

# Log records classified: archivable and tabled flags added.
LOG_CLASSIFIED_CTE = LOG_FIELDS_CTE + """, log_classified AS (
    SELECT *,
      NOT corrupt AND event_id IS NOT NULL AND group_name IS NOT NULL
        AND group_country IS NOT NULL AND topic_names IS NOT NULL AS archivable
    FROM log_fields
), log_rows AS (
    SELECT *, archivable AND group_id IS NOT NULL AND group_city IS NOT NULL AS tabled
    FROM log_classified
), tabled_rows AS (
    SELECT "partition", "offset", ts AS ingest_ts, rsvp_id, event_id, event_name, event_time,
           group_id, group_name, group_country AS country, group_city AS city,
           topic_names AS group_topics
    FROM log_rows WHERE tabled
), archive_rows AS (
    SELECT "partition", "offset", event_id, replace(group_name, '"', '') AS group_name,
           group_country, nullif(group_state, '') AS group_state,
           array_to_string(list_transform(topic_names, lambda t: replace(t, '"', '')), ', ')
             AS group_topics,
           epoch_us(ts) // 1000 AS ingest_ms, topic_names
    FROM log_rows WHERE archivable
)"""

PARSE_RSVPS_SQL = LOG_FIELDS_CTE + """
SELECT "partition", "offset", ts AS ingest_ts, corrupt, rsvp_id, mtime, response, event_id,
       event_name, event_time, group_id, group_name, group_country, group_state, group_city,
       topic_names
FROM log_fields"""

FEED_RSVPS_SQL = "WITH feed_text AS (\n    SELECT file_name, line_no, line FROM feed_lines\n" \
    "    WHERE length(trim(line, ' \t\r\n')) > 0\n), " + \
    document_sql("feed_text", "line", "file_name, line_no").replace("src_", "feed_") + """
SELECT file_name, line_no, corrupt, rsvp_id, mtime, response, event_id, event_name, event_time,
       group_id, group_name, group_country, group_state, group_city, topic_names
FROM feed_fields"""

LOG_REJECTS_SQL = LOG_CLASSIFIED_CTE + """
SELECT "partition", "offset",
       CASE WHEN corrupt THEN 'corrupt'
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN group_name IS NULL THEN 'missing_group_name'
            WHEN group_country IS NULL THEN 'missing_group_country'
            WHEN topic_names IS NULL THEN 'missing_group_topics'
            WHEN group_id IS NULL THEN 'missing_group_id'
            ELSE 'missing_group_city' END AS reason,
       archivable AS archived
FROM log_rows WHERE NOT tabled"""

SERVING_ROWS_SQL = LOG_CLASSIFIED_CTE + "\nSELECT * FROM tabled_rows"

LOG_TO_ARCHIVE_SQL = LOG_CLASSIFIED_CTE + """
SELECT "partition", "offset", event_id, group_name, group_country, group_state, group_topics,
       ingest_ms
FROM archive_rows"""

INGEST_METRICS_SQL = LOG_CLASSIFIED_CTE + """, totals AS (
    SELECT count(*) AS records, count(*) FILTER (WHERE corrupt) AS corrupt,
           count(*) FILTER (WHERE archivable) AS archived,
           count(*) FILTER (WHERE tabled) AS tabled
    FROM log_rows
)
SELECT 'records' AS metric, records AS value FROM totals
UNION ALL SELECT 'corrupt', corrupt FROM totals
UNION ALL SELECT 'archived', archived FROM totals
UNION ALL SELECT 'archive_rejected', records - archived FROM totals
UNION ALL SELECT 'tabled', tabled FROM totals
UNION ALL SELECT 'table_rejected', records - tabled FROM totals"""

COUNTRY_HOUR_COUNTS_SQL = LOG_CLASSIFIED_CTE + """
SELECT group_country AS country, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour,
       count(*) AS n
FROM log_rows WHERE archivable AND len(topic_names) > 0
GROUP BY ALL"""

# First record of each key under (timestamp, rsvp_id, partition, offset).
_FIRST = 'row_number() OVER (PARTITION BY {key} ORDER BY ingest_ts, rsvp_id, "partition", "offset") = 1'

CITIES_BY_COUNTRY_SQL = LOG_CLASSIFIED_CTE + "\nSELECT DISTINCT country, city FROM tabled_rows"

EVENTS_BY_ID_SQL = LOG_CLASSIFIED_CTE + f"""
SELECT event_id, country, city, event_time, event_name, group_name, group_topics
FROM tabled_rows QUALIFY {_FIRST.format(key="event_id")}"""

GROUPS_BY_CITY_SQL = LOG_CLASSIFIED_CTE + f"""
SELECT city, group_id, group_name
FROM tabled_rows QUALIFY {_FIRST.format(key="city, group_id")}"""

EVENTS_BY_GROUP_SQL = LOG_CLASSIFIED_CTE + f"""
SELECT group_id, event_id, country, city, event_time, event_name, group_name, group_topics
FROM tabled_rows QUALIFY {_FIRST.format(key="group_id, event_id")}"""

MERGE_CITIES_SQL = LOG_CLASSIFIED_CTE + """
SELECT country, city FROM prior_cities
UNION SELECT country, city FROM tabled_rows"""

MERGE_GROUPS_SQL = LOG_CLASSIFIED_CTE + f""", added AS (
    SELECT city, group_id, group_name
    FROM tabled_rows QUALIFY {_FIRST.format(key="city, group_id")}
)
SELECT city, group_id, group_name FROM prior_groups
UNION ALL
SELECT a.city, a.group_id, a.group_name FROM added a
WHERE NOT EXISTS (SELECT 1 FROM prior_groups p WHERE p.city = a.city AND p.group_id = a.group_id)"""

_MERGED_EVENTS_CTE = LOG_CLASSIFIED_CTE + f""", added AS (
    SELECT event_id, country, city, event_time, event_name, group_name, group_topics
    FROM tabled_rows QUALIFY {_FIRST.format(key="event_id")}
), merged_events AS (
    SELECT event_id, country, city, event_time, event_name, group_name, group_topics
    FROM prior_events
    UNION ALL
    SELECT * FROM added a WHERE NOT EXISTS (SELECT 1 FROM prior_events p WHERE p.event_id = a.event_id)
)"""

LOG_TO_TABLES_SQL = _MERGED_EVENTS_CTE + "\nSELECT * FROM merged_events"

EVENTS_BY_ID_FROM_POSITION_SQL = LOG_CLASSIFIED_CTE + f""", starts AS (
    SELECT "partition", min("offset") AS start_offset FROM rsvp_log
    WHERE "timestamp" >= TIMESTAMPTZ '2026-05-15 00:00:00+00' GROUP BY ALL
)
SELECT event_id, country, city, event_time, event_name, group_name, group_topics
FROM tabled_rows t JOIN starts s USING ("partition")
WHERE t."offset" >= s.start_offset
QUALIFY {_FIRST.format(key="event_id")}"""

GROUP_EVENT_COUNTS_SQL = LOG_CLASSIFIED_CTE + """
SELECT group_id, arg_min(group_name, (ingest_ts, rsvp_id, "partition", "offset")) AS group_name,
       count(DISTINCT event_id) AS events
FROM tabled_rows GROUP BY group_id"""

ALL_COUNTRIES_SQL = LOG_CLASSIFIED_CTE + """
SELECT DISTINCT country FROM (SELECT country FROM prior_cities UNION SELECT country FROM tabled_rows)"""

CITIES_IN_COUNTRY_SQL = LOG_CLASSIFIED_CTE + """
SELECT city FROM (SELECT country, city FROM prior_cities UNION SELECT country, city FROM tabled_rows)
WHERE country = 'us'"""

EVENT_DETAILS_SQL = _MERGED_EVENTS_CTE + """
SELECT event_name, event_time, group_name, city, country, group_topics
FROM merged_events WHERE event_id = 'haaarbumbq'"""

GROUPS_IN_CITY_SQL = MERGE_GROUPS_SQL.replace(
    "SELECT city, group_id, group_name FROM prior_groups\nUNION ALL",
    "SELECT city, group_name, group_id FROM (\nSELECT city, group_id, group_name FROM prior_groups\nUNION ALL"
) + ") WHERE city = 'Mirzelwenford'"

EVENTS_OF_GROUP_SQL = LOG_CLASSIFIED_CTE + f"""
SELECT event_id, event_name, event_time, group_name, city, country, group_topics
FROM tabled_rows WHERE group_id = 17000805
QUALIFY {_FIRST.format(key="group_id, event_id")}"""

ARCHIVE_EVENT_DETAILS_SQL = _MERGED_EVENTS_CTE + """, keys AS (
    SELECT DISTINCT event_id FROM rsvp_archive WHERE event_id IS NOT NULL
)
SELECT k.event_id, m.event_id IS NOT NULL AS found, m.event_name, m.event_time, m.group_name,
       m.city, m.country, m.group_topics
FROM keys k LEFT JOIN merged_events m ON k.event_id = m.event_id"""

CITIES_BY_COUNTRY_NAMED_SQL = LOG_CLASSIFIED_CTE + """, cities AS (
    SELECT country, city FROM prior_cities UNION SELECT country, city FROM tabled_rows
)
SELECT c.country, d.name, count(*) AS cities, list_sort(list(c.city)) AS city_list
FROM cities c LEFT JOIN country_codes d ON upper(c.country) = d.code
GROUP BY c.country, d.name"""

LOG_POSITIONS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       max("offset") - min("offset") + 1 - count(*) AS gaps
FROM rsvp_log GROUP BY "partition\""""

LATE_RECORDS_SQL = """
WITH r AS (
    SELECT "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM rsvp_log
)
SELECT "partition", "offset", "timestamp",
       (epoch_us(prev) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM r WHERE "timestamp" < prev"""

REPEATED_MESSAGES_SQL = """
WITH g AS (
    SELECT value, count(*) AS copies,
           arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
           arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
    FROM rsvp_log GROUP BY value HAVING count(*) >= 2
), t AS (SELECT *, try(decode(value)) AS txt FROM g)
SELECT first_partition, first_offset, copies,
       CASE WHEN CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END
            THEN CASE WHEN json_type(txt, '$.rsvp_id') IN ('BIGINT', 'UBIGINT')
                      THEN try_cast(txt->>'$.rsvp_id' AS BIGINT) END END AS rsvp_id
FROM t"""

FEED_TO_LOG_SQL = """
WITH lines AS (
    SELECT file_name, line_no, rtrim(line, ' \t\r\n') AS text FROM feed_lines
    WHERE length(trim(line, ' \t\r\n')) > 0
), checked AS (
    SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false)
              AS published
    FROM lines
)
SELECT file_name, line_no, published, CASE WHEN published THEN text END AS value FROM checked"""

# Reports over the log run at 2026-05-17 20:20:30 UTC: six-hour window (13:00, 19:00).
TOP_TOPIC_BY_COUNTRY_UNSPLIT_SQL = LOG_CLASSIFIED_CTE + """, t AS (
    SELECT group_country AS country, unnest(topic_names) AS topic FROM log_rows
    WHERE archivable AND len(topic_names) > 0
      AND ts > TIMESTAMPTZ '2026-05-17 13:00:00+00' AND ts < TIMESTAMPTZ '2026-05-17 19:00:00+00'
), counts AS (SELECT country, topic, count(*) AS n FROM t GROUP BY ALL)
SELECT country, topic, n FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, topic DESC) = 1"""

# Archive and log together, run at 2026-05-11 06:20:30 UTC: window (23:00, 05:00).
EVENTS_PER_COUNTRY_ALL_HISTORY_SQL = LOG_CLASSIFIED_CTE + """, both_sources AS (
    SELECT group_country, group_topics, try_cast(ingest_ms AS BIGINT) AS t FROM rsvp_archive
    UNION ALL
    SELECT group_country, group_topics, ingest_ms FROM archive_rows
)
SELECT group_country AS country, count(*) AS n FROM both_sources
WHERE t > epoch_ms(TIMESTAMP '2026-05-10 23:00:00') AND t < epoch_ms(TIMESTAMP '2026-05-11 05:00:00')
  AND length(group_topics) > 0
GROUP BY group_country"""

EVENT_ATTENDANCE_SQL = LOG_CLASSIFIED_CTE + """, latest AS (
    SELECT rsvp_id, event_id, response FROM log_rows
    WHERE archivable AND rsvp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rsvp_id
                               ORDER BY mtime DESC NULLS LAST, ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT event_id, count(*) AS rsvps, count(*) FILTER (WHERE response = 'yes') AS yes,
       count(*) FILTER (WHERE response = 'no') AS no
FROM latest GROUP BY event_id"""
