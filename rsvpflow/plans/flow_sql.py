"""SQL (DuckDB dialect) stating what jobs over stored tables, redone days and live reports return."""

from __future__ import annotations

from rsvpflow.plans.log_sql import EVENTS_BY_GROUP_SQL, LOG_CLASSIFIED_CTE, LOG_TO_TABLES_SQL, MERGE_CITIES_SQL, MERGE_GROUPS_SQL

_EVENT = ("json_object('event_name', event_name, 'event_time', event_time, 'group_topics', group_topics, "
          "'group_name', group_name, 'city', city, 'country', country)")
LOOKUP_RESPONSES_SQL = f"""WITH cities AS ({MERGE_CITIES_SQL}), events AS ({LOG_TO_TABLES_SQL}),
 city_groups AS ({MERGE_GROUPS_SQL}), group_events AS ({EVENTS_BY_GROUP_SQL})
SELECT 'all_countries' AS lookup, '' AS parameter, to_json(list(country ORDER BY country))::VARCHAR AS response
FROM (SELECT DISTINCT country FROM cities) HAVING count(*) > 0
UNION ALL SELECT 'all_cities_by_country', country, to_json(list(city ORDER BY city))::VARCHAR FROM cities GROUP BY country
UNION ALL SELECT 'event_by_id', event_id, {_EVENT}::VARCHAR FROM events
UNION ALL SELECT 'groups_by_city', city, to_json(list(json_object('city', city, 'group_name', group_name, 'group_id', group_id)
                                                      ORDER BY group_id))::VARCHAR FROM city_groups GROUP BY city
UNION ALL SELECT 'events_by_group', group_id::VARCHAR, to_json(list({_EVENT} ORDER BY event_id))::VARCHAR FROM group_events GROUP BY group_id"""

LIVE_TABLES_SQL = f"""WITH cities AS ({MERGE_CITIES_SQL}), events AS ({LOG_TO_TABLES_SQL}),
 city_groups AS ({MERGE_GROUPS_SQL}), group_events AS ({EVENTS_BY_GROUP_SQL})
SELECT 'cities_by_country' AS table_name, country, city, NULL::BIGINT AS group_id, NULL AS event_id, NULL AS event_name,
       NULL::BIGINT AS event_time, NULL AS group_name, NULL::VARCHAR[] AS group_topics FROM cities
UNION ALL SELECT 'groups_by_city', NULL, city, group_id, NULL, NULL, NULL, group_name, NULL FROM city_groups
UNION ALL SELECT 'events_by_id', country, city, NULL, event_id, event_name, event_time, group_name, group_topics FROM events
UNION ALL SELECT 'events_by_group', country, city, group_id, event_id, event_name, event_time, group_name, group_topics FROM group_events"""

ARCHIVE_BACKFILL_SQL = LOG_CLASSIFIED_CTE + """, bounds AS (
    SELECT epoch_ms(TIMESTAMP '2026-05-11') AS first, epoch_ms(TIMESTAMP '2026-05-12') AS past
)
SELECT event_id, group_name, group_country, group_state, group_topics, ingest_ms FROM rsvp_archive, bounds
WHERE NOT coalesce(try_cast(ingest_ms AS BIGINT) >= first AND try_cast(ingest_ms AS BIGINT) < past, false)
UNION ALL
SELECT event_id, group_name, group_country, group_state, nullif(group_topics, ''), ingest_ms::VARCHAR FROM archive_rows, bounds
WHERE ingest_ms >= first AND ingest_ms < past"""

LIVE_REPORTS_SQL = LOG_CLASSIFIED_CTE + """, counted AS (
    SELECT *, ingest_ms AS t FROM archive_rows WHERE length(group_topics) > 0
), six AS (
    SELECT *, unnest(range(t // 3600000 + 1, t // 3600000 + 7)) AS window_hour FROM counted
), three AS (
    SELECT *, unnest(range(t // 3600000 + 1, t // 3600000 + 4)) AS window_hour FROM counted WHERE group_country = 'us'
), topics AS (
    SELECT window_hour, group_country, unnest(string_split(group_topics, ', ')) AS topic FROM six WHERE t > (window_hour - 6) * 3600000
), topic_counts AS (SELECT window_hour, group_country, topic, count(*) AS n FROM topics GROUP BY ALL
), ends AS (
    SELECT 'query1' AS report, window_hour, group_country AS code, count(*) AS n, NULL AS topic, NULL::VARCHAR[] AS group_names
    FROM six WHERE t > (window_hour - 6) * 3600000 GROUP BY ALL
    UNION ALL
    SELECT 'query2', window_hour, group_state, NULL, NULL, list_sort(list(DISTINCT group_name))
    FROM three WHERE t > (window_hour - 3) * 3600000 GROUP BY ALL
    UNION ALL
    SELECT * FROM (SELECT 'query3', window_hour, group_country, n, topic, NULL::VARCHAR[] FROM topic_counts
    QUALIFY row_number() OVER (PARTITION BY window_hour, group_country ORDER BY n DESC, topic DESC) = 1)
)
SELECT report, to_timestamp(window_hour * 3600) AS window_end, code, n, topic, group_names FROM ends"""

EVENT_SEARCH_SQL = f"""WITH events AS ({LOG_TO_TABLES_SQL}), texts AS (
    SELECT event_id, unnest(list_concat([event_name, group_name], coalesce(group_topics, []))) AS text FROM events
), words AS (
    SELECT event_id, word FROM (SELECT event_id, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))) AS word FROM texts)
    WHERE regexp_matches(word, '[\\p{{L}}\\p{{N}}]')
), totals AS (SELECT (SELECT count(*) FROM events) AS events, (SELECT count(*) FROM words) / (SELECT count(*) FROM events) AS mean
), lengths AS (SELECT event_id, count(*) AS length FROM words GROUP BY event_id
), holding AS (SELECT word, count(DISTINCT event_id) AS holding FROM words GROUP BY word
), counted AS (SELECT word, event_id, count(*) AS times FROM words GROUP BY ALL)
SELECT word, event_id, ln(1 + (events - holding + 0.5) / (holding + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean) AS weight
FROM counted JOIN holding USING (word) JOIN lengths USING (event_id), totals"""
