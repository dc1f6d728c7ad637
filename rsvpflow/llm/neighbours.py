"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards of bounded size and similar length: beside a much
longer one, the differences between the others would be lost in rounding.  Each
shard is a hierarchical navigable small-world graph, stored as one row of flat
arrays; the few vectors of a rare length are compared one by one instead.
Blocks of queries meet every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.storage import stored

SHARD_ROWS = 8192
EXACT_ROWS = 1024  # shards of up to so many distinct vectors need no graph
LENGTH_RATIO = 4   # between the longest and the shortest vector of a shard, at most
QUERY_BLOCK = 256
LINKS = 16         # neighbours that a new vector gets; it may hold twice as many in the end
BUILD_BEAM = 64
SEARCH_BEAM = 160
SHRINK = 16        # each level holds about one in so many of the vectors below


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search of all queries at once; nodes and similarities, best first.  Missing ones are -1.

    ``links`` holds each node's neighbours, padded with -1; ``start`` one node per query.
    """
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1, np.int64)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    nodes[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start])
    open_ = np.zeros((len(queries), beam), bool)
    open_[:, 0] = True
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[rows, start] = True
    while True:
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            return nodes, near
        best = open_[active].argmax(axis=1)  # beams are sorted, so the first open node is the nearest
        open_[active, best] = False
        found = links[nodes[active, best]]
        new = (found >= 0) & ~seen[active[:, None], found]
        seen[active[:, None], np.where(found >= 0, found, nodes[active, best][:, None])] = True
        similar = np.where(new, np.einsum("qnd,qd->qn", vectors[found], queries[active]), -np.inf)
        all_near = np.concatenate([near[active], similar], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(new, found, -1)], axis=1), order, axis=1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), order, axis=1)


def _diverse(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates (best first), those nearer to the row's vector than to a chosen one; then the next best."""
    given = vectors[np.maximum(nodes, 0)]
    between = np.einsum("ncd,nkd->nck", given, given)
    chosen = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        blocked = (chosen[:, :i] & (between[:, i, :i] > near[:, i:i + 1])).any(axis=1) if i else False
        chosen[:, i] = (nodes[:, i] >= 0) & ~blocked
    order = np.argsort(np.where(nodes < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(nodes, order, axis=1)


def _link(links: np.ndarray, vectors: np.ndarray, new: np.ndarray, targets: np.ndarray) -> None:
    """Link new nodes with their targets both ways; a full node keeps its nearest neighbours."""
    source = np.repeat(new, targets.shape[1])
    target = targets.ravel()
    source, target = source[target >= 0], target[target >= 0]
    touched = np.unique(np.concatenate([source, target]))
    old = links[touched]
    a = np.concatenate([source, target, np.repeat(touched, old.shape[1])])
    b = np.concatenate([target, source, old.ravel()])
    pairs = np.unique(np.stack([a, b], axis=1)[(b >= 0) & (a != b)], axis=0)
    near = np.einsum("nd,nd->n", vectors[pairs[:, 0]], vectors[pairs[:, 1]])
    order = np.lexsort((-near, pairs[:, 0]))
    pairs = pairs[order]
    rank = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    keep = rank < links.shape[1]
    links[touched] = -1
    links[pairs[keep, 0], rank[keep]] = pairs[keep, 1]


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of each level, the full one first.

    A node of a level also stands in all levels below; nodes are in random
    order, so a level is made of the first nodes of the one below.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 4 * SHRINK:
        sizes.append(max(1, sizes[-1] // SHRINK))
    levels = []
    for size in sizes:
        links = np.full((size, 2 * LINKS), -1, np.int32)
        done = 0
        while done < size:
            stop = min(size, max(2 * done, 128), done + 1024)
            batch = np.arange(done, stop)
            own = vectors[batch] @ vectors[batch].T
            own[np.triu_indices(len(batch))] = -np.inf
            nodes, near = np.broadcast_to(batch, own.shape), own
            if done:
                entry = (vectors[batch] @ vectors[:min(done, 4 * SHRINK)].T).argmax(axis=1)
                found, similar = _search(vectors[:done], links[:done], vectors[batch], entry, BUILD_BEAM)
                nodes, near = np.concatenate([found, nodes], axis=1), np.concatenate([similar, near], axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :3 * LINKS]
            near = np.take_along_axis(near, order, axis=1)
            nodes = np.where(np.isfinite(near), np.take_along_axis(nodes, order, axis=1), -1)
            _link(links, vectors, batch, _diverse(vectors, nodes, near))
            done = stop
        levels.append(links)
    return levels


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int = SEARCH_BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query: down from the smallest level, then a wide search of the full one."""
    at = (queries @ vectors[:len(levels[-1])].T).argmax(axis=1)
    for links in reversed(levels[1:]):
        at = _search(vectors[:len(links)], links, queries, at, 8)[0][:, 0]
    return _search(vectors, levels[0], queries, at, beam)


def _index_shard(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """One shard as flat arrays: distinct vectors, the smallest ids of each, and the graph's levels."""
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors, first, group = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
    shuffled = np.random.default_rng(1).permutation(len(vectors))
    place = np.empty_like(shuffled)
    place[shuffled] = np.arange(len(shuffled))
    vectors, group = vectors[shuffled], place[group.ravel()]
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = rank < most  # of equal vectors, only the smallest ids can be among the nearest
    # one more dimension gives all vectors the same length: the largest product is then the nearest vector
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled ** 2).sum(axis=1)
    level = np.concatenate([scaled, np.sqrt(squares.max() - squares)[:, None]], axis=1) / np.sqrt(squares.max())
    levels = build_graph(level.astype(np.float32)) if len(vectors) > EXACT_ROWS else []
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "vectors": [vectors.tobytes()], "points": [level.astype(np.float32).tobytes()],
        "ids": [ids[order][by_group][kept].astype(np.int64).tobytes()],
        "ends": [np.cumsum(np.minimum(sizes, most)).astype(np.int64).tobytes()],
        "levels": [[links.tobytes() for links in levels]]})


def _search_shards(limit: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = np.array(row["queries"], np.float64)
                count = len(row["ends"]) // 8
                vectors = np.frombuffer(row["vectors"]).reshape(count, -1)
                points = np.frombuffer(row["points"], np.float32).reshape(count, -1)
                levels = [np.frombuffer(links, np.int32).reshape(-1, 2 * LINKS) for links in row["levels"]]
                scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
                if levels:
                    nodes, _ = search_graph(points, levels, np.concatenate([scaled, np.zeros((len(queries), 1))], axis=1).astype(np.float32))
                else:
                    nodes = np.broadcast_to(np.arange(count), (len(queries), count))
                ids, ends = np.frombuffer(row["ids"], np.int64), np.concatenate(([0], np.frombuffer(row["ends"], np.int64)))
                found = []
                for query, own, near in zip(row["query_ids"], queries, nodes):
                    near = near[near >= 0]
                    products = (vectors[near] * own).sum(axis=1)
                    sizes = np.diff(ends)[near]
                    at = np.repeat(ends[near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    scores, candidates = np.repeat(products, sizes), ids[at]
                    others = candidates != query
                    best = np.lexsort((candidates[others], -scores[others]))[:limit]
                    found.append((np.full(len(best), query), candidates[others][best], scores[others][best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    return search


def _length_range(vector: Column) -> Column:
    """Number of the range of lengths that a vector is in; lengths near 1 share one."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x)))
    squares = F.aggregate(vector, F.lit(0.0), lambda done, x: done + (x / largest) * (x / largest))
    return F.floor((F.log(largest) + F.log(squares) / 2) / math.log(LENGTH_RATIO) + 0.5).cast("int")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` vectors of largest inner product with each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller id.  Vectors without an id, or null, zero or with null or
    non-finite components take no part; nor do those of another length than most.
    Repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
            F.col("vec_id").isNotNull() & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists(values, lambda x: x != 0)).distinct()

    rows = usable(vectors).withColumn("range", _length_range(F.col("embedding")))
    counts = rows.groupBy(F.size("embedding").alias("length"), "range").count().orderBy("length", "range").collect()
    by_length = Counter()
    for row in counts:
        by_length[row.length] += row["count"]
    length = max(by_length, key=lambda size: (by_length[size], -size), default=0)
    shards, dealt = 0, []
    for row in counts:
        if row.length == length:
            own = -(-row["count"] // SHARD_ROWS)
            dealt += [F.lit(row.range), F.struct(F.lit(shards).alias("first"), F.lit(own).alias("own"))]
            shards += own
    shards = max(1, shards)
    place = F.create_map(*dealt)[F.col("range")] if dealt else F.struct(F.lit(0).alias("first"), F.lit(1).alias("own"))
    own_length = F.size("embedding") == length
    index = stored(rows.where(own_length).withColumn("place", place)
                   .select("vec_id", "embedding", (F.col("place.first") + F.pmod(F.xxhash64("vec_id"), F.col("place.own"))).alias("shard"))
                   .groupBy("shard").applyInPandas(
                       lambda group: _index_shard(group, limit + 1),
                       "shard long, vectors binary, points binary, ids binary, ends binary, levels array<binary>"),
                   "vector-index")
    asked = usable(queries).where(own_length)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocked = (asked.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
               .select(F.col("asked.vec_id").alias("query_ids"), F.col("asked.embedding").alias("queries"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    found = blocked.join(index, "shard").mapInArrow(_search_shards(limit), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= limit).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
