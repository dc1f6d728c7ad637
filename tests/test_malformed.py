"""Malformed records, rejection reasons and CSV round trips on made-up inputs."""

import json

from pyspark.sql import functions as F

from rsvpflow.operators.parse import classify
from rsvpflow.plans.ingest import feed_documents, parsed_log, typed_rsvps
from rsvpflow.sources.archive_csv import read_archive_csv, write_archive_csv
from rsvpflow.streaming.publish import classify_lines
from tests.fixtures import document, log_frame, ts

GOOD = document(1, "e1", "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"])


def with_changes(**changes):
    doc = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        target = doc
        *parents, leaf = path.split("__")
        for p in parents:
            target = target[p]
        if value is KeyError:
            target.pop(leaf)
        else:
            target[leaf] = value
    return json.dumps(doc)


def reasons(spark, values):
    log = log_frame(spark, [(0, i, ts("12:00:00"), v) for i, v in enumerate(values)])
    rows = classify(parsed_log(log)).orderBy("offset").collect()
    return [(r.reason, r.archivable, r.tabled) for r in rows]


def test_reject_reasons_in_order(spark):
    values = [
        json.dumps(GOOD),
        json.dumps(GOOD)[:-5],                       # cut off
        b'{"rsvp_id": 1, "group": {"group_name": "\xff"}}',  # not UTF-8
        with_changes(group__group_id="1"),           # wrong JSON type
        with_changes(event__event_id=KeyError),
        with_changes(group__group_name=None),
        with_changes(group__group_country=KeyError),
        with_changes(group__group_topics=KeyError),
        with_changes(group__group_id=KeyError),
        with_changes(group__group_city=None),
        with_changes(event__time=KeyError),          # allowed
        with_changes(group__group_topics=[]),        # allowed
        "[1, 2]",
        "",
    ]
    assert reasons(spark, values) == [
        (None, True, True),
        ("corrupt", False, False),
        ("corrupt", False, False),
        ("corrupt", False, False),
        ("missing_event_id", False, False),
        ("missing_group_name", False, False),
        ("missing_group_country", False, False),
        ("missing_group_topics", False, False),
        ("missing_group_id", True, False),
        ("missing_group_city", True, False),
        (None, True, True),
        (None, True, True),
        ("corrupt", False, False),
        ("corrupt", False, False),
    ]


def test_corrupt_records_have_all_fields_null(spark):
    log = log_frame(spark, [(0, 0, ts("12:00:00"), with_changes(group__group_id="7"))])
    row = typed_rsvps(log).collect()[0]
    assert row.corrupt and all(row[c] is None for c in row.asDict() if c not in
                               ("partition", "offset", "ingest_ts", "corrupt"))


def test_missing_and_empty_topics_differ(spark):
    log = log_frame(spark, [(0, 0, ts("12:00:00"), with_changes(group__group_topics=KeyError)),
                            (0, 1, ts("12:00:00"), with_changes(group__group_topics=[]))])
    rows = typed_rsvps(log).orderBy("offset").collect()
    assert rows[0].topic_names is None and rows[1].topic_names == []


def test_strings_are_kept_exactly(spark):
    name = ' "Quoted", \\ back é\U0001F600\n '
    log = log_frame(spark, [(0, 0, ts("12:00:00"), with_changes(group__group_name=name))])
    assert typed_rsvps(log).collect()[0].group_name == name


def test_feed_skips_blank_lines_and_flags_bad_ones(spark):
    lines = spark.createDataFrame(
        [("f", 0, json.dumps(GOOD)), ("f", 1, ""), ("f", 2, " "), ("f", 3, json.dumps(GOOD) + "\r"),
         ("f", 4, json.dumps(GOOD)[:30]), ("f", 5, json.dumps(GOOD) + " x"), ("f", 6, "[1]")],
        "file_name string, line_no bigint, line string")
    docs = feed_documents(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.corrupt) for r in docs][:3] == [(0, False), (3, False), (4, True)]
    published = classify_lines(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.published) for r in published] == [
        (0, True), (3, True), (4, False), (5, False), (6, False)]
    assert json.loads(published[1].value) == GOOD


def test_archive_csv_round_trip(spark, scratch_dir):
    # Made-up archive rows with separators, quotes, newlines and spaces in the text.
    rows = [
        ("e1", 'Trail "A", x', "us", None, "", "1"),
        ("e2", " lead\ntrail ", "gb", "", None, None),
        ("e3", "back\\slash\\", "de", '"', '","', "2"),
        ("e4", "Köln \U0001F600\r\n", "#c", " ", "a, b", "3"),
        ("e5", None, None, None, None, None),
    ]
    schema = ("event_id string, group_name string, group_country string, group_state string, "
              "group_topics string, ingest_ms string")
    df = spark.createDataFrame(rows, schema)
    write_archive_csv(df, scratch_dir + "/csv")
    back = read_archive_csv(spark, scratch_dir + "/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert back.where(F.col("event_id") == "e1").count() == 1


# Made-up values that are not one standard JSON object of the document schema.
NOT_DOCUMENTS = [
    with_changes(event__event_id=7), with_changes(group__group_name=True), with_changes(group__group_name={"a": 1}),
    with_changes(group__group_topics=[{"topic_name": 5}]), with_changes(group__group_lat="NaN"),
]
NOT_ONE_OBJECT = [
    json.dumps(GOOD) + " trailing", json.dumps(GOOD) + " " + json.dumps(GOOD), json.dumps(GOOD) + "] junk",
    "{'response': 'yes'}", '{"mtime": NaN}', '{"response": "a\tb"}', "[1]", json.dumps(GOOD)[:30],
]


def test_values_that_are_not_one_document_are_corrupt(spark):
    good = [json.dumps(GOOD), with_changes(response=None), json.dumps(GOOD) + "\r\n", with_changes(group__group_lat=3)]
    values = good + NOT_DOCUMENTS + NOT_ONE_OBJECT
    log = log_frame(spark, [(0, i, ts("12:00:00"), v) for i, v in enumerate(values)])
    rows = typed_rsvps(log).orderBy("offset").collect()
    assert [r.corrupt for r in rows] == [False] * len(good) + [True] * (len(values) - len(good))
    assert rows[0].topic_names[0] == "Hiking" and rows[1].response is None


def test_only_single_json_objects_are_published(spark):
    values = NOT_DOCUMENTS + NOT_ONE_OBJECT
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                                  "file_name string, line_no bigint, line string")
    published = [r.published for r in classify_lines(lines).orderBy("line_no").collect()]
    assert published == [True] * len(NOT_DOCUMENTS) + [False] * len(NOT_ONE_OBJECT)
    assert all(r.corrupt for r in feed_documents(lines).collect())


def test_types_that_the_json_reader_is_lenient_about(spark):
    right = ['{"response": null}', '{"resp\\u006fnse": "yes"}', '{"venue": {"lon": -1.5}}', '{"other": {"response": 5}}',
             '{"event": {"event_name": "say \\"response\\": 5"}}', '{"event": {"event_name": "caf\\u00e9"}}']
    wrong = ['{"response": 5}', '{"response" : true}', '{"response"\t:{}}', '{"resp\\u006fnse": 5}', '{"venue": {"lon": "NaN"}}',
             '{"group": {"group_topics": [{"topic_name": "a"}, {"topic_name": 5}]}}', '{"rsvp_id": 1}, {"rsvp_id": 2}']
    from rsvpflow.operators.parse import parse_documents
    parsed = parse_documents(spark.createDataFrame([(text, text) for text in right + wrong], "id string, value string"))
    assert {r.id for r in parsed.where("corrupt").collect()} == set(wrong)
