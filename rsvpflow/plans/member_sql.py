"""SQL (DuckDB dialect) stating what the queries on members and edited events return."""

from __future__ import annotations

from rsvpflow.plans.log_sql import LOG_CLASSIFIED_CTE

_LATEST = 'mtime DESC NULLS LAST, ts DESC, "partition" DESC, "offset" DESC'
_IN_ORDER = 'mtime NULLS FIRST, ts, "partition", "offset"'

# Log records with the member who sent them.
_MEMBERS_CTE = LOG_CLASSIFIED_CTE + """, member_rows AS (
    SELECT r.*, CASE WHEN NOT r.corrupt THEN (c.doc->>'$.member.member_id')::BIGINT END AS member_id
    FROM log_rows r JOIN log_checked c USING ("partition", "offset")
)"""

EVENT_ATTENDANCE_BY_COUNTRY_SQL = LOG_CLASSIFIED_CTE + f""", latest AS (
    SELECT group_country AS country, response FROM log_rows
    WHERE archivable AND len(topic_names) > 0 AND rsvp_id IS NOT NULL AND response IN ('yes', 'no')
      AND ts > TIMESTAMPTZ '2026-05-17 13:00:00+00' AND ts < TIMESTAMPTZ '2026-05-17 19:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY {_LATEST}) = 1
)
SELECT country, count(*) FILTER (response = 'yes') AS yes, count(*) FILTER (response = 'no') AS no
FROM latest GROUP BY country"""

EVENT_VERSIONS_SQL = LOG_CLASSIFIED_CTE + f""", edits AS (
    SELECT *, lag(event_name) OVER w IS DISTINCT FROM event_name
              OR lag(event_time) OVER w IS DISTINCT FROM event_time AS changed
    FROM log_rows WHERE NOT corrupt AND event_id IS NOT NULL AND event_name IS NOT NULL
      AND event_time IS NOT NULL AND mtime IS NOT NULL
    WINDOW w AS (PARTITION BY event_id ORDER BY {_IN_ORDER})
)
SELECT event_id, row_number() OVER w AS version, event_name, event_time, mtime AS valid_from_ms,
       lead(mtime) OVER w AS valid_to_ms
FROM edits WHERE changed WINDOW w AS (PARTITION BY event_id ORDER BY {_IN_ORDER})"""

RELATED_GROUPS_SQL = _MEMBERS_CTE + """, members AS (
    SELECT DISTINCT group_id, member_id FROM member_rows
    WHERE NOT corrupt AND group_id IS NOT NULL AND member_id IS NOT NULL AND response = 'yes'
), sizes AS (SELECT group_id, count(*) AS size FROM members GROUP BY group_id
), pairs AS (
    SELECT a.group_id, b.group_id AS related_group_id, count(*) AS shared
    FROM members a JOIN members b ON a.member_id = b.member_id AND a.group_id <> b.group_id GROUP BY ALL
), similar_groups AS (
    SELECT p.*, shared / (a.size + b.size - shared) AS similarity
    FROM pairs p JOIN sizes a ON a.group_id = p.group_id JOIN sizes b ON b.group_id = p.related_group_id
)
SELECT group_id, related_group_id,
       row_number() OVER (PARTITION BY group_id ORDER BY similarity DESC, related_group_id) AS rank, shared, similarity
FROM similar_groups QUALIFY rank <= 10"""

DOUBLE_BOOKINGS_SQL = _MEMBERS_CTE + f""", starts AS (
    SELECT event_id, event_time FROM member_rows WHERE NOT corrupt AND event_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST}) = 1
), replies AS (
    SELECT member_id, event_id, response FROM member_rows
    WHERE NOT corrupt AND event_id IS NOT NULL AND member_id IS NOT NULL AND response IN ('yes', 'no')
    QUALIFY row_number() OVER (PARTITION BY member_id, event_id ORDER BY {_LATEST}) = 1
), booked AS (SELECT member_id, event_id, event_time FROM replies JOIN starts USING (event_id) WHERE response = 'yes')
SELECT a.member_id, a.event_id, b.event_id AS other_event_id, a.event_time, b.event_time AS other_event_time
FROM booked a JOIN booked b ON a.member_id = b.member_id
 AND (a.event_time < b.event_time OR (a.event_time = b.event_time AND a.event_id < b.event_id))
 AND b.event_time - a.event_time < 120 * 60000"""
