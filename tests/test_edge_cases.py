"""Reports, tables and lookups on hand-written rows covering bounds, ties and nulls."""

import json

import pytest
from pyspark.sql import functions as F

from rsvpflow.operators.flatten import archive_rows, serving_rows
from rsvpflow.plans import lookups, reports, serving
from rsvpflow.plans.ingest import parsed_log
from tests.fixtures import AS_OF, edge_log


@pytest.fixture(scope="module")
def log(spark):
    return edge_log(spark).cache()


@pytest.fixture(scope="module")
def archive(log):
    return archive_rows(parsed_log(log)).cache()


@pytest.fixture(scope="module")
def rows(log):
    return serving_rows(parsed_log(log)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_country_counts_exclude_both_bounds_and_rows_without_topics(archive):
    got = as_dict(reports.events_per_country_of(archive, AS_OF), "country", "n")
    assert got == {"de": 1, "gb": 1, "us": 5}


def test_distinct_events_per_country(archive):
    got = as_dict(reports.events_per_country_of(archive, AS_OF, distinct_events=True), "country", "n")
    assert got == {"de": 1, "gb": 1, "us": 4}


def test_us_groups_by_state_merges_names_once_quotes_are_gone(archive):
    got = as_dict(reports.us_groups_by_state_of(archive, AS_OF), "state", "groups")
    assert got == {"MA": ["Coders"], "OR": ["Trail A"], None: ["Nomads"]}


def test_top_topic_ties_go_to_the_greatest_name(archive):
    got = {r.country: (r.topic, r.n) for r in reports.top_topic_by_country_of(archive, AS_OF).collect()}
    assert got == {"de": ("Bücher", 1), "gb": ("Wine", 1), "us": ("Hiking", 2)}


def test_top_topic_with_whole_topic_lists(log):
    records = parsed_log(log).select(
        F.col("doc.event.event_id").alias("event_id"), F.col("doc.group.group_name").alias("group_name"),
        F.col("doc.group.group_country").alias("group_country"),
        F.col("doc.group.group_state").alias("group_state"),
        F.transform("doc.group.group_topics", lambda t: t["topic_name"]).alias("group_topics"),
        F.unix_millis("timestamp").alias("ingest_ms"))
    got = {r.country: (r.topic, r.n) for r in reports.top_topic_by_country_of(records, AS_OF).collect()}
    assert got == {"de": ("Bücher", 1), "gb": ("Food, Wine", 1), "us": ("Hiking", 2)}


def test_top_topic_by_distinct_events(archive):
    got = {r.country: (r.topic, r.n)
           for r in reports.top_topic_by_country_of(archive, AS_OF, distinct_events=True).collect()}
    assert got == {"de": ("Bücher", 1), "gb": ("Wine", 1), "us": ("Walking", 1)}


def test_country_report_document(archive):
    doc = reports.report_documents(archive, AS_OF)["query1"].collect()[0].document
    assert json.loads(doc) == {"time_start": "11:00", "time_end": "17:00",
                               "statistics": [{"de": 1}, {"gb": 1}, {"us": 5}]}


def test_state_report_document_names_the_null_state_unknown(archive):
    doc = json.loads(reports.report_documents(archive, AS_OF)["query2"].collect()[0].document)
    assert doc["statistics"] == [{"MA": ["Coders"]}, {"OR": ["Trail A"]}, {"unknown": ["Nomads"]}]


def test_empty_window_still_gives_one_document(archive):
    docs = reports.report_documents(archive, "2030-01-01 00:00:00")
    for name, df in docs.items():
        rows = df.collect()
        assert len(rows) == 1 and json.loads(rows[0].document)["statistics"] == [], name


def test_serving_table_sizes(rows):
    assert serving.cities_of(rows).count() == 6
    assert serving.events_by_id_of(rows).count() == 8
    assert serving.groups_by_city_of(rows).count() == 7
    assert serving.events_by_group_of(rows).count() == 8


def test_first_write_wins_and_quotes_are_kept(rows):
    e1 = serving.events_by_id_of(rows).where("event_id = 'e1'").collect()[0]
    assert (e1.event_name, e1.group_name, e1.group_topics) == ("Hike", 'Trail "A"', ["Hiking", "Camping"])


def test_first_write_wins_whatever_the_row_order(rows):
    forward = sorted(map(tuple, serving.events_by_id_of(rows).collect()))
    backward = sorted(map(tuple, serving.events_by_id_of(rows.orderBy(F.desc("offset")).repartition(3))
                          .collect()))
    assert forward == backward


def test_event_without_time_keeps_a_null_time(rows):
    e7 = serving.events_by_id_of(rows).where("event_id = 'e7'").collect()[0]
    assert e7.event_time is None and e7.city == "Köln"


def test_lookups(rows):
    cities = serving.cities_of(rows)
    assert sorted(r.country for r in cities.select("country").distinct().collect()) == ["ca", "de", "gb", "us"]
    assert sorted(r.city for r in lookups.cities_in(cities, "us").collect()) == ["Austin", "Bend", "Cambridge"]
    assert lookups.cities_in(cities, "US").count() == 0
    groups = serving.groups_by_city_of(rows)
    assert sorted(r.group_id for r in groups.where(F.col("city") == "Cambridge").collect()) == [3, 4]
    assert [r.group_id for r in groups.where(F.col("city") == "St. John's").collect()] == [6]
    events = serving.events_by_group_of(rows)
    assert sorted(r.event_name for r in events.where("group_id = 3").collect()) == ["Demo", "Sprint"]


def test_lookup_by_a_table_of_keys(spark, rows):
    events = serving.events_by_id_of(rows)
    keys = spark.createDataFrame([("e1",), ("e9",), ("e2",)], "id string")
    got = sorted(r.event_id for r in lookups.event_details_of(events, keys).collect())
    assert got == ["e1", "e2"]
    assert lookups.event_details_of(events, "nope").count() == 0


def test_times_outside_the_calendar_are_null_and_in_no_report(spark):
    from rsvpflow.plans.backfill import (events_per_country_hourly_of, top_topic_by_country_hourly_of,
                                         us_groups_by_state_hourly_of)
    from rsvpflow.plans.ingest import type_archive
    # made-up rows; the first time is in nanoseconds
    archive = spark.createDataFrame([("e1", "Trail", "us", "OR", "Hiking", "1778500000000000000"),
                                     ("e2", "Trail", "us", "OR", "Hiking", "1778500000000")],
                                    "event_id string, group_name string, group_country string, group_state string, "
                                    "group_topics string, ingest_ms string")
    assert [r.ingest_ts is None for r in type_archive(archive).orderBy("event_id").collect()] == [True, False]
    for report in (events_per_country_hourly_of, top_topic_by_country_hourly_of, us_groups_by_state_hourly_of):
        assert {r.window_end.year for r in report(archive).collect()} == {2026}
