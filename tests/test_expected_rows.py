"""Queries over a small folder of made-up tables, against rows worked out by hand."""

import tempfile

import pytest

from rsvpflow.plans import log_audit, lookups, quality, serving
from rsvpflow.schemas import ARCHIVE_CSV_SCHEMA, CITIES_SCHEMA, CODES_SCHEMA, EVENTS_SCHEMA
from tests.fixtures import DAY, edge_documents, edge_log, log_frame, ts


@pytest.fixture(scope="module")
def small(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = edge_log(spark)
    resent = log_frame(spark, [(0, 12, ts("17:30:00.000"), bytes(log.where("offset = 0").first().value))])
    log.union(resent).write.parquet(f"{folder}/rsvp_log.parquet")
    archive = [("e1", "Trail", "us", "OR", "Hiking", "1"), ("e99", "Trail", "us", "ZZ", "Hiking", "2"),
               ("e3", "Coders", "xx", None, None, "3"), ("e3", "Coders", "gb", "ZZ", None, "4")]
    tables = {
        "rsvp_archive": (archive, ARCHIVE_CSV_SCHEMA),
        "prior_cities": ([("us", "Bend"), ("gb", "Ely")], CITIES_SCHEMA),
        "prior_events": ([], EVENTS_SCHEMA),
        "country_codes": ([("US", "United States"), ("GB", "United Kingdom")], CODES_SCHEMA),
        "state_codes": ([("OR", "Oregon")], CODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_codes_without_a_name(spark, small):
    found = {tuple(r) for r in quality.unmatched_codes(spark, small).collect()}
    assert found == {("country", "xx", 1), ("state", "ZZ", 1)}


def test_log_positions(spark, small):
    row = log_audit.log_positions(spark, small).collect()
    assert [(r.partition, r.first_offset, r.last_offset, r.records, r.gaps) for r in row] == [(0, 0, 12, 11, 2)]


def test_resent_message(spark, small):
    first_id = edge_documents()[0][0]
    assert [tuple(r) for r in log_audit.repeated_messages(spark, small).collect()] == [(0, 0, 2, first_id)]


def test_events_from_a_start_position(spark, small):
    rows = serving.events_by_id_from_position(spark, small, f"{DAY} 15:05:00").collect()
    names = {r.event_id: r.event_name for r in rows}
    assert "e2" not in names  # only sent before the position
    assert names["e1"] == "Hike" and names["e3"] == "Demo" and names["e8"] == "Sprint"


def test_events_of_each_group(spark, small):
    counts = {r.group_id: (r.group_name, r.events) for r in serving.group_event_counts(spark, small).collect()}
    assert counts[1] == ('Trail "A"', 1) and counts[2] == ("Trail A", 1) and counts[3] == ("Coders", 2)


def test_archived_events_with_and_without_details(spark, small):
    found = {r.event_id: r.found for r in lookups.archive_event_details(spark, small).collect()}
    assert found == {"e1": True, "e3": True, "e99": False}


def test_cities_of_named_countries(spark, small):
    rows = {r.country: (r.name, r.cities) for r in lookups.cities_by_country_named(spark, small).collect()}
    assert rows["us"] == ("United States", 3) and rows["gb"] == ("United Kingdom", 2)
