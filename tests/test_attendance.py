"""Attendance counts each RSVP once, by its latest reply (made-up replies)."""

import json

from rsvpflow.plans.attendance import attendance_of
from tests.fixtures import document, log_frame, ts


def reply(rsvp_id, event_id, response, changed=1):
    doc = document(rsvp_id, event_id, "Hike", 1, "Trail", "us", "OR", "Bend", ["Hiking"])
    doc["response"], doc["mtime"] = response, changed
    return json.dumps(doc)


def test_latest_reply_wins_and_resent_copies_count_once(spark):
    log = log_frame(spark, [
        (0, 0, ts("10:00:00"), reply(1, "e1", "yes")),
        (0, 1, ts("11:00:00"), reply(1, "e1", "no")),      # rsvp 1 changes its mind
        (1, 0, ts("10:30:00"), reply(2, "e1", "yes")),
        (1, 1, ts("10:30:00"), reply(2, "e1", "yes")),     # resent copy
        (0, 2, ts("09:00:00"), reply(3, "e1", "no")),
        (1, 2, ts("12:00:00"), reply(3, "e1", "yes")),     # later reply on another partition
        (0, 3, ts("12:00:00"), reply(4, "e2", "yes")),
        (0, 4, ts("12:00:00"), "{cut off"),
    ])
    got = {r.event_id: (r.rsvps, r.yes, r.no) for r in attendance_of(log).collect()}
    assert got == {"e1": (3, 2, 1), "e2": (1, 1, 0)}


def test_an_old_reply_sent_again_does_not_undo_a_newer_one(spark):
    log = log_frame(spark, [
        (0, 0, ts("10:00:00"), reply(1, "e1", "yes", changed=100)),
        (0, 1, ts("11:00:00"), reply(1, "e1", "no", changed=200)),
        (0, 2, ts("12:00:00"), reply(1, "e1", "yes", changed=100)),
    ])
    assert [(r.yes, r.no) for r in attendance_of(log).collect()] == [(0, 1)]
