"""Groups of similar vectors against a comparison of all pairs."""

import numpy as np
import pytest

from rsvpflow.llm.similar_vectors import join_groups, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def brute_force(rows, threshold=0.93):
    links = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v, np.float64), label) for i, v, label in rows
              if label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, v, label in usable:
        for j, w, other in usable:
            if i != j and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                links[i].add(j)
    group = {}
    for i in sorted(links):
        if i not in group:
            todo = [i]
            while todo:
                at = todo.pop()
                if at not in group:
                    group[at] = i
                    todo += links[at]
    return sorted((i, len(links[i]), group[i], group[i] == i) for i in links)


def made_up_vectors():
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((60, 16))
    near = centres[draw.integers(0, 60, 900)] + draw.standard_normal((900, 16)) * draw.choice([0.1, 0.25, 1], (900, 1))
    dense = draw.standard_normal(16) + draw.standard_normal((200, 16)) * 0.02
    vectors = np.concatenate([near, dense, np.repeat(near[:1], 50, axis=0), near[1:2] * 1000]).astype(np.float32)
    rows = [(i * 3, [float(x) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0, 2.0], [2.0, 4.0], [float("inf")] * 16]
    rows += [(10_000 + i, v, 0) for i, v in enumerate(odd)]
    return rows + [(20_000, rows[0][1], None), (20_001, rows[0][1], None)]


@pytest.mark.parametrize("shard_rows", [150, 16_384])
def test_links_and_groups_equal_brute_force(spark, shard_rows):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = sorted(map(tuple, similar_vectors(frame, shard_rows=shard_rows).collect()))
    expected = brute_force(rows)
    found, total = sum(r[1] for r in got), sum(r[1] for r in expected)
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert all(a[1] <= b[1] for a, b in zip(got, expected)) and found >= 0.995 * total
    assert sum(a == b for a, b in zip(got, expected)) >= 0.98 * len(expected)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [1.0, 0.1], 1, ""), (None, [1.0, 0.0], 1, "")], SCHEMA)
    assert sorted(map(tuple, similar_vectors(frame).where("vec_id is not null").collect())) == [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)]
    assert [tuple(r) for r in similar_vectors(frame).where("vec_id is null").collect()] == [(None, 0, None, True)]
    assert similar_vectors(frame.where("vec_id = 9")).count() == 0


def test_groups_are_joined_whatever_the_order():
    root = join_groups(np.arange(8), np.array([1, 5, 3, 7]), np.array([3, 3, 7, 6]))
    assert root.tolist() == [0, 1, 2, 1, 4, 1, 1, 1]
