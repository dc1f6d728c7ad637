"""Operators against brute-force Python versions on generated rows."""

import collections
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rsvpflow.operators.aggregates import first_per_key, term_frequency_by_key, top_term_by_key
from rsvpflow.plans.backfill import events_per_country_hourly_of

HOUR = 3_600_000
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", None])
names = st.sampled_from(["x", "X", "y", "x y", "é", ""])


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 5), st.integers(0, 3), names), max_size=25))
def test_first_per_key_matches_brute_force(spark, rows):
    # Position (row index) makes the order total, as offsets do in the log.
    data = [(k, t, r, i, v) for i, (k, t, r, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, r int, pos int, v string")
    got = {row.k: (row.v, row.t) for row in
           first_per_key(df, ["k"], ["t", "r", "pos"], ["v"]).collect()}
    want = {}
    for k, t, r, pos, v in sorted(data, key=lambda x: (x[1], x[2], x[3])):
        want.setdefault(k, (v, t))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.lists(names, max_size=4)), max_size=25))
def test_top_term_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, terms array<string>")
    got = {r.k: (r.topic, r.n) for r in top_term_by_key(term_frequency_by_key(df, "k", "terms"), "k").collect()}
    counts = collections.defaultdict(collections.Counter)
    for k, terms in rows:
        for t in terms:
            counts[k][t] += 1
    # Highest count, ties to the greatest name by code point.
    want = {k: max(((n, t) for t, n in c.items()))[::-1] for k, c in counts.items() if c}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["us", "de", None]), st.integers(0, 30 * HOUR),
                          st.booleans()), min_size=1, max_size=25))
def test_hourly_backfill_matches_brute_force(spark, rows):
    # Half the rows fall exactly on an hour, the others anywhere.
    data = [(c, "t", str((t // HOUR) * HOUR if on else t)) for c, t, on in rows]
    df = spark.createDataFrame(
        [("e", "g", c, None, topics, ms) for c, topics, ms in data],
        "event_id string, group_name string, group_country string, group_state string, "
        "group_topics string, ingest_ms string")
    # Collected timestamps are naive local times; astimezone reads them as such.
    got = {(r.window_end.astimezone(timezone.utc), r.country): r.n
           for r in events_per_country_hourly_of(df).collect()}
    want = collections.Counter()
    for c, _, ms in data:
        t = int(ms)
        for e in range(t // HOUR + 1, t // HOUR + 8):
            if e * HOUR - 6 * HOUR < t < e * HOUR:
                want[(datetime.fromtimestamp(e * HOUR / 1000, timezone.utc), c)] += 1
    assert got == dict(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 50)),
                min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_late_records_across_offset_blocks_match_brute_force(spark, rows):
    from rsvpflow.plans.log_audit import late_records_of
    from rsvpflow.schemas import LOG_SCHEMA
    base = 1_700_000_000_000
    data = [(b"{}", "all_events", p, o, datetime.fromtimestamp((base + t * 1000) / 1000, timezone.utc))
            for p, o, t in rows]
    log = spark.createDataFrame(data, LOG_SCHEMA)
    # Blocks of three offsets, so running maxima cross many block borders.
    got = {(r.partition, r.offset): r.lateness_ms for r in late_records_of(log, block=3).collect()}
    want = {}
    for p, o, t in rows:
        earlier = [t2 for p2, o2, t2 in rows if p2 == p and o2 < o]
        if earlier and max(earlier) > t:
            want[(p, o)] = (max(earlier) - t) * 1000
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), names)), max_size=25))
def test_distinct_sets_match_brute_force(spark, rows):
    from rsvpflow.operators.aggregates import distinct_set_by_key
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: r.vs for r in distinct_set_by_key(df, "k", "v", alias="vs").collect()}
    want = {}
    for k, v in rows:
        want.setdefault(k, set())
        if v is not None:
            want[k].add(v)
    # Sorted by code point, as Python sorts strings.
    assert got == {k: sorted(vs) for k, vs in want.items()}


@SETTINGS
@given(st.lists(st.tuples(keys, st.sampled_from(["e1", "e2", "e3", None]), st.lists(names, max_size=3)),
                max_size=25))
def test_distinct_event_term_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, e string, terms array<string>")
    got = {(r.k, r.topic): r.n for r in term_frequency_by_key(df, "k", "terms", distinct_of="e").collect()}
    events = collections.defaultdict(set)
    for k, e, terms in rows:
        for t in terms:
            if e is not None:
                events[(k, t)].add(e)
    assert got == {kt: len(es) for kt, es in events.items()}
