"""JSON documents and estimates, checked against SQL results shaped in Python."""

import json
import os

import pytest

from rsvpflow.plans import archive_sql, log_sql, log_reports, lookups, report_jobs, reports
from tests.conftest import data_root
from tests.frames import duckdb_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def statistics(rows, value):
    """Report entries sorted by key, a null key written ``unknown``."""
    entries = [("unknown" if r[0] is None else r[0], value(r)) for r in rows]
    return [{k: v} for k, v in sorted(entries, key=lambda e: e[0])]


def expected_documents(con, country_sql, state_sql, topic_sql, labels):
    (c_start, end), (s_start, _) = labels
    return {
        "query1": {"time_start": c_start, "time_end": end,
                   "statistics": statistics(con.execute(country_sql).fetchall(), lambda r: r[1])},
        "query2": {"time_start": s_start, "time_end": end,
                   "statistics": statistics(con.execute(state_sql).fetchall(), lambda r: list(r[1]))},
        "query3": {"time_start": c_start, "time_end": end,
                   "statistics": statistics(con.execute(topic_sql).fetchall(), lambda r: {r[1]: r[2]})},
    }


def test_run_reports_documents(spark, folder):
    got = {r.report: json.loads(r.document) for r in report_jobs.run_reports(spark, folder).collect()}
    con = duckdb_connection(folder)
    want = expected_documents(con, archive_sql.EVENTS_PER_COUNTRY_SQL,
                              archive_sql.US_GROUPS_BY_STATE_SQL,
                              archive_sql.TOP_TOPIC_BY_COUNTRY_SQL,
                              (("13:00", "19:00"), ("16:00", "19:00")))
    assert got == want


def _log_report_sql(hours, select):
    start = f"TIMESTAMPTZ '2026-05-17 {19 - hours:02d}:00:00+00'"
    end = "TIMESTAMPTZ '2026-05-17 19:00:00+00'"
    return log_sql.LOG_CLASSIFIED_CTE + f""", kept AS (
    SELECT a.* FROM archive_rows a JOIN rsvp_log l USING ("partition", "offset")
    WHERE l."timestamp" > {start} AND l."timestamp" < {end} AND length(a.group_topics) > 0
)
{select}"""


def test_run_reports_from_log_documents(spark, folder):
    got = {r.report: json.loads(r.document)
           for r in log_reports.run_reports_from_log(spark, folder).collect()}
    con = duckdb_connection(folder)
    country = _log_report_sql(6, "SELECT group_country, count(*) FROM kept GROUP BY 1")
    state = _log_report_sql(3, "SELECT group_state, list_sort(list_distinct(list(group_name))) "
                               "FROM kept WHERE group_country = 'us' GROUP BY 1")
    topic = _log_report_sql(6, """, t AS (
    SELECT group_country AS c, unnest(string_split(group_topics, ', ')) AS topic FROM kept
), n AS (SELECT c, topic, count(*) AS n FROM t GROUP BY ALL)
SELECT c, topic, n FROM n QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, topic DESC) = 1""")
    topic = topic.replace("\n, t AS", ", t AS")
    want = expected_documents(con, country, state, topic, (("13:00", "19:00"), ("16:00", "19:00")))
    assert got == want


def test_event_documents(spark, folder):
    got = {r.event_id: json.loads(r.document) for r in lookups.event_details_json(spark, folder).collect()}
    con = duckdb_connection(folder)
    want = {}
    for event_id, country, city, event_time, name, group, topics in con.execute(
            log_sql.LOG_TO_TABLES_SQL).fetchall():
        want[event_id] = {"event_name": name, "event_time": event_time,
                          "group_topics": None if topics is None else list(topics),
                          "group_name": group, "city": city, "country": country}
    assert got == want


def test_approximate_distinct_events_within_five_percent(spark, folder):
    got = {r.country: r.events_estimate
           for r in reports.approx_distinct_events_per_country(spark, folder).collect()}
    exact = dict(duckdb_connection(folder).execute(archive_sql.DISTINCT_EVENTS_PER_COUNTRY_SQL).fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, country


def test_ingest_metric_laws(spark, folder):
    from rsvpflow.streaming.metrics import ingest_metrics
    m = {r.metric: r.value for r in ingest_metrics(spark, folder).collect()}
    assert m["archived"] >= m["tabled"]
    assert m["corrupt"] <= m["archive_rejected"] <= m["table_rejected"]
    assert m["records"] == m["archived"] + m["archive_rejected"] == m["tabled"] + m["table_rejected"]
    assert m["records"] == spark.read.parquet(os.path.join(folder, "rsvp_log.parquet")).count()
