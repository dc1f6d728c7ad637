"""Groups of nearly equal vectors among those with the same label.

Equal vectors are one point that counts as often as it occurs.  The points of a
label are dealt into shards of bounded size, each indexed by a hierarchical
navigable small-world graph.  The points of every shard are searched for in the
graph of every shard of their label, once for each pair of shards.  Before that,
an audit holds some searches against a full comparison and widens the search
until it finds what there is.  Candidates are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.components import connected_components
from rsvpflow.llm.neighbours import build_graph, search_graph
from rsvpflow.llm.storage import stored

THRESHOLD = 0.93
SHARD_ROWS = 16_384
FIRST_BEAM = 16
# Searches held against a full comparison, for points whose nearest is at most so far below the threshold.
AUDITED, AUDIT_MARGIN, AUDIT_RECALL = 512, 0.1, 0.995
_BLOCK = 512
_ROUNDING = 1e-5  # of products in single precision


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: unit vectors in random order, their ids and numbers of copies, and the graph's levels."""
    rows = rows.sort_values("id").sample(frac=1, random_state=1)
    vectors = np.stack(rows["values"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    return pd.DataFrame({
        **{name: [rows[name].iloc[0]] for name in ("label", "length", "shards", "shard")},
        "ids": [rows["id"].to_numpy(np.int64).tobytes()], "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "levels": [[links.tobytes() for links in build_graph(vectors.astype(np.float32))]]})


def audited_beam(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, own: np.ndarray, threshold: float) -> int:
    """The narrowest beam that finds the nearest point of nearly all audited queries; as wide as the shard if none does.

    ``own`` holds each query's own place among the points, or -1.
    """
    chosen = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(np.int64)
    queries, own = queries[chosen], own[chosen]
    products = queries @ points.T
    products[own >= 0, own[own >= 0]] = -np.inf
    nearest = products.max(axis=1)
    near = nearest >= threshold - AUDIT_MARGIN
    beam = FIRST_BEAM
    while near.any() and beam < len(points):
        nodes, found = search_graph(points, levels, queries[near], beam)
        found = np.where(nodes == own[near, None], -np.inf, found)
        if (found.max(axis=1) >= nearest[near] - _ROUNDING).mean() >= AUDIT_RECALL:
            return beam
        beam *= 2
    return min(beam, len(points))


def similar_pairs(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, own: np.ndarray,
                  threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries and the points whose cosine with them is ``threshold`` or more, in blocks; both hold unit vectors.

    A query whose beam is full of such points may have more; it is compared with the whole shard.
    """
    single, asked = points.astype(np.float32), queries.astype(np.float32)
    least = threshold - _ROUNDING
    beam = audited_beam(single, levels, asked, own, threshold)
    for start in range(0, len(queries), _BLOCK):
        block = np.arange(start, min(start + _BLOCK, len(queries)))
        query = node = np.empty(0, np.int64)
        if beam < len(points):
            nodes, near = search_graph(single, levels, asked[block], beam)
            full = near[:, -1] >= least
            at, place = np.nonzero((near >= least) & ~full[:, None])
            query, node = block[at], nodes[at, place]
            block = block[full]
        if len(block):
            at, place = np.nonzero(asked[block] @ single.T >= least)
            query, node = np.concatenate([query, block[at]]), np.concatenate([node, place])
        for part in range(0, len(query), 1 << 18):  # a dense group has many pairs
            a, b = query[part:part + (1 << 18)], node[part:part + (1 << 18)]
            right = (np.einsum("nd,nd->n", queries[a], points[b]) >= threshold) & (own[a] != b)
            yield a[right], b[right]


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all nodes after the nodes ``a`` and ``b`` are linked."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        root[high[apart]] = low[apart]
        while not np.array_equal(root, root[root]):
            root = root[root]


def _links(threshold: float):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two shards, or within one: their number for each point, and one link that joins it to its group."""
        rows = rows.sort_values("shard")
        index, asked = rows.iloc[0], rows.iloc[-1]
        same = len(rows) == 1
        points = np.frombuffer(index["vectors"]).reshape(len(index["ids"]) // 8, -1)
        queries = points if same else np.frombuffer(asked["vectors"]).reshape(len(asked["ids"]) // 8, -1)
        levels = [np.frombuffer(links, np.int32).reshape(-1, 32) for links in index["levels"]]
        own = np.arange(len(points)) if same else np.full(len(queries), -1)
        shift = 0 if same else len(points)
        ids = np.frombuffer(index["ids"] if same else index["ids"] + asked["ids"], np.int64)
        copies = np.frombuffer(index["copies"] if same else index["copies"] + asked["copies"], np.int64)
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for query, node in similar_pairs(points, levels, queries, own, threshold):
            np.add.at(count, query + shift, copies[node])
            if not same:
                np.add.at(count, node, copies[query + shift])
            root = join_groups(root, query + shift, node)
        linked = (count > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[linked], "links": count[linked], "other": ids[root[linked]]})

    return search


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each row's number of links and the group it belongs to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two vectors of one
    label and length are linked if their cosine is ``threshold`` or more.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, itself included) and ``kept``
    (whether that is its own).  Vectors without an id or a label, or that are
    null, zero or hold null or non-finite components, link with nothing.
    Repeated rows are one vector, and so are different ones under one id; each
    row is returned.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("values"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                        & F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & F.exists("values", lambda x: x != 0), F.lit(False))
    keys = ["label", "key", "second_key"]
    keyed = rows.select("vec_id", "label", "values", F.when(usable, F.xxhash64("values")).alias("key"),
                        F.xxhash64(F.lit(1), "values").alias("second_key"))
    points = stored(keyed.where("key is not null").groupBy(*keys)
                    .agg(F.any_value("values").alias("values"), F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
                    .withColumn("length", F.size("values")), "points")
    shards = points.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = (points.join(shards, ["label", "length"])
             .select("label", "length", "shards", F.pmod(F.xxhash64("id"), "shards").alias("shard"), "id", "copies", "values"))
    label = dict(points.dtypes)["label"]
    index = stored(dealt.groupBy("label", "length", "shard").applyInPandas(
        _index, f"label {label}, length int, shards long, shard long, ids binary, copies binary, vectors binary, levels array<binary>"),
        "similar-index")
    met = index.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    pairs = met.select("label", "length", "shard", F.least("shard", "met").alias("first"), F.greatest("shard", "met").alias("second"),
                       "ids", "copies", "vectors", F.when(F.col("shard") <= F.col("met"), F.col("levels")).alias("levels"))
    found = stored(pairs.groupBy("label", "length", "first", "second")
                   .applyInPandas(_links(threshold), "id long, links long, other long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    results = (points.select(*keys, "id", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    joined = keyed.select("vec_id", *keys).join(results, keys, "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def similar_embeddings(spark, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
