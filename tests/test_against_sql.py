"""Every query with a SQL statement of its result must agree with it in DuckDB."""

import os

import pytest

from rsvpflow.plans import (archive_days, archive_sql, attendance, backfill, event_changes, flow_sql, ingest, log_audit, log_reports,
                            log_sql, lookups, member_sql, quality, related, reports, responses, serving)
from rsvpflow.sources import archive_csv
from rsvpflow.streaming import archive as stream_archive
from rsvpflow.streaming import hourly as stream_hourly
from rsvpflow.streaming import live_reports
from rsvpflow.streaming import metrics as stream_metrics
from rsvpflow.streaming import publish as stream_publish
from rsvpflow.streaming import tables as stream_tables

from tests.conftest import data_root
from tests.frames import diff, duckdb_connection, spark_rows, sql_rows

CASES = {
    "parse_rsvps": (ingest.parse_rsvps, log_sql.PARSE_RSVPS_SQL),
    "feed_rsvps": (ingest.feed_rsvps, log_sql.FEED_RSVPS_SQL),
    "log_rejects": (ingest.log_rejects, log_sql.LOG_REJECTS_SQL),
    "serving_rows": (ingest.log_serving_rows, log_sql.SERVING_ROWS_SQL),
    "archive_typed": (ingest.archive_typed, archive_sql.ARCHIVE_TYPED_SQL),
    "archive_csv_roundtrip": (archive_csv.archive_csv_roundtrip, archive_sql.ARCHIVE_CSV_ROUNDTRIP_SQL),
    "log_positions": (log_audit.log_positions, log_sql.LOG_POSITIONS_SQL),
    "late_records": (log_audit.late_records, log_sql.LATE_RECORDS_SQL),
    "repeated_messages": (log_audit.repeated_messages, log_sql.REPEATED_MESSAGES_SQL),
    "unmatched_codes": (quality.unmatched_codes, archive_sql.UNMATCHED_CODES_SQL),
    "feed_to_log": (stream_publish.feed_to_log, log_sql.FEED_TO_LOG_SQL),
    "log_to_archive": (stream_archive.log_to_archive, log_sql.LOG_TO_ARCHIVE_SQL),
    "log_to_tables": (stream_tables.log_to_tables, log_sql.LOG_TO_TABLES_SQL),
    "ingest_metrics": (stream_metrics.ingest_metrics, log_sql.INGEST_METRICS_SQL),
    "country_hour_counts": (stream_hourly.country_hour_counts, log_sql.COUNTRY_HOUR_COUNTS_SQL),
    "all_countries": (lookups.all_countries, log_sql.ALL_COUNTRIES_SQL),
    "cities_in_country": (lookups.cities_in_country, log_sql.CITIES_IN_COUNTRY_SQL),
    "event_details": (lookups.event_details, log_sql.EVENT_DETAILS_SQL),
    "groups_in_city": (lookups.groups_in_city, log_sql.GROUPS_IN_CITY_SQL),
    "events_of_group": (lookups.events_of_group, log_sql.EVENTS_OF_GROUP_SQL),
    "archive_event_details": (lookups.archive_event_details, log_sql.ARCHIVE_EVENT_DETAILS_SQL),
    "cities_by_country_named": (lookups.cities_by_country_named, log_sql.CITIES_BY_COUNTRY_NAMED_SQL),
    "events_per_country": (reports.events_per_country, archive_sql.EVENTS_PER_COUNTRY_SQL),
    "distinct_events_per_country": (reports.distinct_events_per_country,
                                    archive_sql.DISTINCT_EVENTS_PER_COUNTRY_SQL),
    "events_per_country_named": (reports.events_per_country_named,
                                 archive_sql.EVENTS_PER_COUNTRY_NAMED_SQL),
    "us_groups_by_state": (reports.us_groups_by_state, archive_sql.US_GROUPS_BY_STATE_SQL),
    "us_groups_by_state_named": (reports.us_groups_by_state_named,
                                 archive_sql.US_GROUPS_BY_STATE_NAMED_SQL),
    "top_topic_by_country": (reports.top_topic_by_country, archive_sql.TOP_TOPIC_BY_COUNTRY_SQL),
    "top_topic_by_country_distinct": (reports.top_topic_by_country_distinct,
                                      archive_sql.TOP_TOPIC_BY_COUNTRY_DISTINCT_SQL),
    "top_topic_by_country_unsplit": (log_reports.top_topic_by_country_unsplit,
                                     log_sql.TOP_TOPIC_BY_COUNTRY_UNSPLIT_SQL),
    "topic_counts_by_country": (reports.topic_counts_by_country,
                                archive_sql.TOPIC_COUNTS_BY_COUNTRY_SQL),
    "cities_by_country": (serving.cities_by_country, log_sql.CITIES_BY_COUNTRY_SQL),
    "events_by_id": (serving.events_by_id, log_sql.EVENTS_BY_ID_SQL),
    "groups_by_city": (serving.groups_by_city, log_sql.GROUPS_BY_CITY_SQL),
    "events_by_group": (serving.events_by_group, log_sql.EVENTS_BY_GROUP_SQL),
    "merge_cities": (serving.merged_cities, log_sql.MERGE_CITIES_SQL),
    "merge_groups": (serving.merged_groups, log_sql.MERGE_GROUPS_SQL),
    "events_by_id_from_position": (serving.events_by_id_from_position,
                                   log_sql.EVENTS_BY_ID_FROM_POSITION_SQL),
    "group_event_counts": (serving.group_event_counts, log_sql.GROUP_EVENT_COUNTS_SQL),
    "events_per_country_hourly": (backfill.events_per_country_hourly,
                                  archive_sql.EVENTS_PER_COUNTRY_HOURLY_SQL),
    "top_topic_by_country_hourly": (backfill.top_topic_by_country_hourly,
                                    archive_sql.TOP_TOPIC_BY_COUNTRY_HOURLY_SQL),
    "us_groups_by_state_hourly": (backfill.us_groups_by_state_hourly,
                                  archive_sql.US_GROUPS_BY_STATE_HOURLY_SQL),
    "events_per_country_all_history": (log_reports.events_per_country_all_history,
                                       log_sql.EVENTS_PER_COUNTRY_ALL_HISTORY_SQL),
    "event_attendance": (attendance.event_attendance, log_sql.EVENT_ATTENDANCE_SQL),
    "event_attendance_by_country": (attendance.event_attendance_by_country, member_sql.EVENT_ATTENDANCE_BY_COUNTRY_SQL),
    "event_versions": (event_changes.event_versions, member_sql.EVENT_VERSIONS_SQL),
    "related_groups": (related.related_groups, member_sql.RELATED_GROUPS_SQL),
    "live_tables": (stream_tables.live_tables, flow_sql.LIVE_TABLES_SQL),
    "live_reports": (live_reports.live_reports, flow_sql.LIVE_REPORTS_SQL),
    "archive_backfill": (archive_days.archive_backfill, flow_sql.ARCHIVE_BACKFILL_SQL),
    "event_search": (responses.event_search, flow_sql.EVENT_SEARCH_SQL),
    "double_bookings": (event_changes.double_bookings, member_sql.DOUBLE_BOOKINGS_SQL),
}

# Data folders compared; RSVPFLOW_SQL_FOLDERS overrides (comma separated).
FOLDERS = os.environ.get("RSVPFLOW_SQL_FOLDERS", "sf0.01,odd").split(",")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    query, sql = CASES[name]
    got = spark_rows(query(spark, folder))
    want = sql_rows(duckdb_connection(folder), sql)
    assert got == want, f"{name}: {diff(got, want)}"
