"""Related groups, event versions and clashing events on small made-up logs."""

import json
import random
from collections import defaultdict

from rsvpflow.plans.event_changes import double_bookings_of, event_versions_of
from rsvpflow.plans.related import group_members, related_groups_of
from tests.fixtures import log_frame, ts


def record(event, changed, *, name="Hike", start=0, member=1, response="yes", group=1):
    return json.dumps({"mtime": changed, "response": response, "member": {"member_id": member},
                       "event": {"event_id": event, "event_name": name, "time": start}, "group": {"group_id": group}})


def log_of(spark, texts):
    return log_frame(spark, [(i % 2, i, ts("10:00:00"), text) for i, text in enumerate(texts)])


def by_brute_force(members, limit):
    groups = defaultdict(set)
    for group, member in members:
        groups[group].add(member)
    found = set()
    for a, own in groups.items():
        near = sorted((-len(own & other) / len(own | other), b, len(own & other))
                      for b, other in groups.items() if a != b and own & other)
        found |= {(a, b, rank + 1, shared, -similarity) for rank, (similarity, b, shared) in enumerate(near[:limit])}
    return found


def test_related_groups_equal_brute_force_for_any_bound_of_busy_members(spark):
    draw = random.Random(3)
    for _ in range(3):
        # member 0 is in most groups, and low numbers in many
        members = {(group, int(30 * draw.random() ** 3)) for group in range(40) for _ in range(draw.randint(1, 6))}
        members |= {(group, 0) for group in range(30)}
        frame = spark.createDataFrame(sorted(members), "group_id long, member_id long").cache()
        for busy in (1, 5, 100):
            got = {tuple(r) for r in related_groups_of(frame, 4, busy).collect()}
            assert got == by_brute_force(members, 4)


def test_pairs_do_not_grow_with_the_square_of_a_busy_member(spark):
    members = spark.range(3000).selectExpr("id as group_id", "0L as member_id")
    got = related_groups_of(members, 2, 100)
    assert sorted(map(tuple, got.where("group_id in (0, 7)").collect())) == [
        (0, 1, 1, 1, 1.0), (0, 2, 2, 1, 1.0), (7, 0, 1, 1, 1.0), (7, 1, 2, 1, 1.0)]
    assert got.count() == 6000


def test_members_are_those_who_ever_accepted(spark):
    log = log_of(spark, [record("a", 1, member=1), record("a", 2, member=1, response="no"), record("a", 1, member=2, response="no"),
                         record("b", 1, member=1), record("c", 1, member=None), "{cut off"])
    assert [tuple(r) for r in group_members(log).collect()] == [(1, 1)]


def test_versions_follow_the_order_of_changes(spark):
    hour = 3_600_000
    texts = [record("a", 5 * hour, name="Walk"), record("a", 1), record("a", 2), record("a", hour + 1),
             record("a", 3 * hour, start=9), record("a", 1),   # resent
             record("a", 6 * hour, name="Hike", start=9), record("b", 1, name=None), record("c", 7)]
    rows = sorted(map(tuple, event_versions_of(log_of(spark, texts)).collect()))
    assert rows == [("a", 1, "Hike", 0, 1, 3 * hour), ("a", 2, "Hike", 9, 3 * hour, 5 * hour),
                    ("a", 3, "Walk", 0, 5 * hour, 6 * hour), ("a", 4, "Hike", 9, 6 * hour, None), ("c", 1, "Hike", 0, 7, None)]


def test_double_bookings_use_latest_replies_and_starts(spark):
    minute = 60_000
    texts = [record("a", 1), record("b", 1, start=119 * minute), record("c", 1, start=120 * minute),
             record("d", 1, start=5), record("d", 3, response="no", start=5), record("d", 2, start=5),   # withdrawn, then resent
             record("e", 1, start=1), record("e", 2, start=10_000 * minute, member=2),                     # moved away
             record("f", 1, start=-minute), record("a", 1, member=2)]
    rows = sorted(tuple(r)[:3] for r in double_bookings_of(log_of(spark, texts)).collect())
    assert rows == [(1, "a", "b"), (1, "b", "c"), (1, "f", "a")]
