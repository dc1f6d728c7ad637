"""The tree of shared beginnings against a plain version (made-up turns)."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rsvpflow.llm.prefix_tree import SlotTable, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plainly(rows, turnless=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {conv: [row[1:] for row in sorted(own)] for conv, own in turns.items()} | {conv: [] for conv in turnless if conv not in turns}
    members = defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(conv)
    out = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = sorted(conv for conv in own if len(paths[conv]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_turns():
    draw = random.Random(5)
    rows = []
    for conv in range(120):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            rows.append((conv * 7 - 30, turn if turn else None, draw.choice(["user", "user", "assistant", None]),
                         draw.choice(["hello", "hello", "hello", "é", "", None])))
    rows += [(5000 + i, 1, "user", "the same") for i in range(60)] + [(6000, 1, "user", "long " * 30_000), (6001, 2, "user", "tie"), (6001, 2, "user", "a")]
    return rows + [rows[0], (None, 1, "user", "no id")]


@pytest.mark.parametrize("shard_rows", [40, 500_000])
def test_tree_equals_the_plain_version(spark, shard_rows):
    rows = made_up_turns()
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    named = spark.createDataFrame([(9000,), (5000,), (-99,)], "conv_id long")
    got = sorted(map(tuple, prefix_tree(frame, named, shard_rows).collect()), key=repr)
    assert got == plainly(rows, [9000, -99])


def test_an_empty_table_has_no_node(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_a_minimal_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(5000))
    assert (table.slots(keys + np.uint64(1)) == -1).all()
