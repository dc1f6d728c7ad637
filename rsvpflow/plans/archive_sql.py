"""SQL (DuckDB dialect) stating what the archive-based queries return.

Windows use the default run time of each query: the archive reports run at
2026-05-10 20:20:30 UTC, so the six-hour window is (13:00, 19:00) and the
three-hour window (16:00, 19:00) of 2026-05-10, bounds excluded.
"""

from __future__ import annotations

from rsvpflow.functions.time import report_bounds, to_epoch_ms
from rsvpflow.plans.reports import ARCHIVE_AS_OF


def _bounds(hours: int, as_of: str = ARCHIVE_AS_OF) -> tuple[int, int]:
    start, end = report_bounds(as_of, hours)
    return to_epoch_ms(start), to_epoch_ms(end)


def _kept(hours: int, as_of: str = ARCHIVE_AS_OF) -> str:
    start, end = _bounds(hours, as_of)
    return f"""kept AS (
    SELECT *, try_cast(ingest_ms AS BIGINT) AS t FROM rsvp_archive
    WHERE try_cast(ingest_ms AS BIGINT) > {start} AND try_cast(ingest_ms AS BIGINT) < {end}
      AND length(group_topics) > 0
)"""


EVENTS_PER_COUNTRY_SQL = f"""WITH {_kept(6)}
SELECT group_country AS country, count(*) AS n FROM kept GROUP BY group_country"""

DISTINCT_EVENTS_PER_COUNTRY_SQL = f"""WITH {_kept(6)}
SELECT group_country AS country, count(DISTINCT event_id) AS n FROM kept GROUP BY group_country"""

EVENTS_PER_COUNTRY_NAMED_SQL = f"""WITH {_kept(6)}, c AS (
    SELECT group_country AS country, count(*) AS n FROM kept GROUP BY group_country
)
SELECT c.country, CASE WHEN c.country IS NULL THEN NULL ELSE coalesce(d.name, c.country) END AS name,
       c.n
FROM c LEFT JOIN country_codes d ON upper(c.country) = d.code"""

US_GROUPS_BY_STATE_SQL = f"""WITH {_kept(3)}
SELECT group_state AS state, list_sort(list_distinct(list(group_name))) AS groups
FROM kept WHERE group_country = 'us' GROUP BY group_state"""

US_GROUPS_BY_STATE_NAMED_SQL = f"""WITH {_kept(3)}, g AS (
    SELECT group_state AS state, list_sort(list_distinct(list(group_name))) AS groups
    FROM kept WHERE group_country = 'us' GROUP BY group_state
)
SELECT g.state, CASE WHEN g.state IS NULL THEN NULL ELSE coalesce(d.name, g.state) END AS state_name,
       g.groups
FROM g LEFT JOIN state_codes d ON g.state = d.code"""

_TOPIC_COUNTS = f"""WITH {_kept(6)}, t AS (
    SELECT group_country AS country, unnest(string_split(group_topics, ', ')) AS topic FROM kept
), counts AS (
    SELECT country, topic, count(*) AS n FROM t GROUP BY ALL
)"""

TOPIC_COUNTS_BY_COUNTRY_SQL = _TOPIC_COUNTS + "\nSELECT country, topic, n FROM counts"

TOP_TOPIC_BY_COUNTRY_SQL = _TOPIC_COUNTS + """
SELECT country, topic, n FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, topic DESC) = 1"""

TOP_TOPIC_BY_COUNTRY_DISTINCT_SQL = f"""WITH {_kept(6)}, t AS (
    SELECT group_country AS country, event_id, unnest(string_split(group_topics, ', ')) AS topic
    FROM kept
), counts AS (
    SELECT country, topic, count(DISTINCT event_id) AS n FROM t GROUP BY ALL
)
SELECT country, topic, n FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, topic DESC) = 1"""

ARCHIVE_TYPED_SQL = """
SELECT event_id, group_name, group_country, nullif(group_state, '') AS group_state,
       CASE WHEN coalesce(length(group_topics), 0) = 0 THEN []::VARCHAR[]
            ELSE string_split(group_topics, ', ') END AS topics,
       timezone('UTC', epoch_ms(try_cast(ingest_ms AS BIGINT))) AS ingest_ts
FROM rsvp_archive"""

ARCHIVE_CSV_ROUNDTRIP_SQL = """
SELECT event_id, group_name, group_country, group_state, group_topics, ingest_ms FROM rsvp_archive"""

UNMATCHED_CODES_SQL = """
SELECT 'country' AS kind, group_country AS code, count(*) AS rows
FROM rsvp_archive a
WHERE group_country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.code = upper(a.group_country))
GROUP BY group_country
UNION ALL
SELECT 'state', group_state, count(*)
FROM rsvp_archive a
WHERE group_country = 'us' AND group_state IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.code = a.group_state)
GROUP BY group_state"""

# Backfills: every whole hour E that has rows in (E - L, E), by direct definition.
_HOURLY_ROWS = """rows AS (
    SELECT *, try_cast(ingest_ms AS BIGINT) AS t FROM rsvp_archive
    WHERE try_cast(ingest_ms AS BIGINT) IS NOT NULL AND length(group_topics) > 0
), ends AS (
    SELECT unnest(generate_series((SELECT min(t) // 3600000 FROM rows),
                                  (SELECT max(t) // 3600000 + 7 FROM rows))) * 3600000 AS e
)"""

EVENTS_PER_COUNTRY_HOURLY_SQL = f"""WITH {_HOURLY_ROWS}
SELECT to_timestamp(e // 1000) AS window_end, group_country AS country, count(*) AS n
FROM ends JOIN rows ON rows.t > ends.e - 6 * 3600000 AND rows.t < ends.e
GROUP BY ALL"""

TOP_TOPIC_BY_COUNTRY_HOURLY_SQL = f"""WITH {_HOURLY_ROWS}, t AS (
    SELECT e, group_country AS country, unnest(string_split(group_topics, ', ')) AS topic
    FROM ends JOIN rows ON rows.t > ends.e - 6 * 3600000 AND rows.t < ends.e
), counts AS (
    SELECT e, country, topic, count(*) AS n FROM t GROUP BY ALL
)
SELECT to_timestamp(e // 1000) AS window_end, country, topic, n FROM counts
QUALIFY row_number() OVER (PARTITION BY e, country ORDER BY n DESC, topic DESC) = 1"""

US_GROUPS_BY_STATE_HOURLY_SQL = f"""WITH {_HOURLY_ROWS}
SELECT to_timestamp(e // 1000) AS window_end, group_state AS state,
       list_sort(list_distinct(list(group_name))) AS groups
FROM ends JOIN rows ON rows.t > ends.e - 3 * 3600000 AND rows.t < ends.e
WHERE group_country = 'us'
GROUP BY ALL"""
