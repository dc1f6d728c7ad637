"""Near-duplicate documents by MinHash.

1. Each document becomes its set of word shingles, its smallest values under
   many universal hash functions, and one key per band of these minima.
2. Documents with the same set form a class; its smallest id stands for it.
   Classes that share a band key are candidates.
3. In each band, every member is compared with a few: the one that shares most
   bands with others (the text the others are copies of), and two more.  A
   comparison looks at the minima first, then at the full sets.
4. What is still apart is searched exactly, without comparing all pairs of a
   band: two sets that overlap enough share one of their rarest shingles, and
   most copies that link with nothing have too many shingles of their own to
   share any of these.
5. Links become components by large-star and small-star steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.components import connected_components
from rsvpflow.llm.storage import stored
from rsvpflow.llm.words import distinct, mixed, split_words, text_slices, window_hashes, word_hashes

BANDS = 32
ROWS = 6

_RANDOM = np.random.default_rng(7)
_SCALE = (_RANDOM.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_BAND = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    codes, bounds, dictionary = split_words(texts, lower=True)
    words = word_hashes(dictionary)[codes] if len(dictionary) else np.empty(0, np.uint64)
    shingles = window_hashes(words, size)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= size:
            yield distinct(shingles[start:stop - size + 1])
        else:
            yield window_hashes(words[start:stop], stop - start) if stop > start else np.empty(0, np.uint64)


def _minima(shingles: np.ndarray, work: np.ndarray) -> np.ndarray:
    """The least value of each hash function; ``work`` has a row for each and is overwritten."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(values), work.shape[1]):
        some = values[start:start + work.shape[1]]
        hashed = np.multiply(some, _SCALE, out=work[:, :len(some)])
        hashed += _SHIFT
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: the size and fingerprint of its shingle set, its band keys and its minima."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, minima binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = np.empty((BANDS * ROWS, 512), np.uint32)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                sizes, first, second, minima = [], [], [], []
                for shingles in shingle_sets(texts, size):
                    sizes.append(len(shingles))
                    first.append(shingles.sum(dtype=np.uint64))
                    second.append(mixed(shingles).sum(dtype=np.uint64))
                    minima.append(_minima(shingles, work))
                signature = np.array(minima, np.uint32)
                grouped = signature.reshape(len(minima), BANDS, ROWS).astype(np.uint64)
                keys = np.broadcast_to(_BAND, grouped.shape[:2])
                for row in range(ROWS):
                    keys = mixed(keys ^ grouped[:, :, row])
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                                                 pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(np.array(first, np.uint64).view(np.int64)),
                     pa.array(np.array(second, np.uint64).view(np.int64)), bands,
                     pa.array([row.tobytes() for row in signature.astype(np.uint16)], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "minima"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(sketch, schema)


def _similar_minima(pairs: DataFrame, reps: DataFrame, share: float) -> DataFrame:
    """Pairs of which at least ``share`` of the minima agree."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                               .reshape(batch.num_rows, -1) for c in ("minima_a", "minima_b"))
                yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= share))

    return (pairs.join(reps.select(F.col("doc_id").alias("a"), F.col("minima").alias("minima_a")), "a")
            .join(reps.select(F.col("doc_id").alias("b"), F.col("minima").alias("minima_b")), "b")
            .mapInArrow(agree, "a long, b long"))


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of each document in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                found = list(shingle_sets(texts, size))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))],
                    names=["doc_id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(ids, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>")
            .dropDuplicates(["doc_id"]))


def _links(pairs: DataFrame, reps: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    # 0.13 is over four standard deviations of the estimate from the minima
    likely = _similar_minima(pairs, reps, percent / 100 - 0.13)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stored(
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"), "links")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component of each ``member`` as ``label``; its own id if it has no link."""
    return members.join(labels.withColumnRenamed("node", "member"), "member", "left") \
        .withColumn("label", F.coalesce("component", "member")).drop("component")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each member of a band with the most central member of the band and with two more."""
    crowd = members.groupBy("band").agg(F.count("*").alias("crowd"))
    central = members.join(crowd, "band").groupBy("member").agg(F.sum("crowd").alias("rank"))
    pivots = members.join(central, "member").groupBy("band").agg(F.array_distinct(F.array(
        F.max_by("member", F.struct("rank", "member")), F.min_by("member", F.xxhash64("member")),
        F.max_by("member", F.xxhash64("member")))).alias("pivots"))
    return (members.join(pivots, "band").select("member", F.explode("pivots").alias("pivot"))
            .where("member != pivot")
            .select(F.least("member", "pivot").alias("a"), F.greatest("member", "pivot").alias("b")).distinct())


def _remaining_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs across components that can overlap enough, among members of bands that hold several components.

    Order all shingles from rare to common.  If two sets overlap by ``percent``,
    the first ``size - needed + 1`` shingles of each hold a common one, where
    ``needed`` is the overlap that the set needs at least.

    The smaller set of a pair must have enough shingles left from there on to
    link with a set of its own size.  Documents that share long boilerplate, but
    too little to link, fail this, so a common shingle does not pair them all.
    """
    placed = _labelled(members, labels)
    apart = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low < high").select("band")
    members = placed.join(apart, "band", "left_semi").select("member", "label").distinct()
    rows = members.join(sets, members.member == sets.doc_id).select(
        "member", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = rows.join(spread, "shingle").groupBy("member", "label", "size").agg(
        F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("common"))
    first = F.expr(f"size - cast(ceil(size * {percent} / 100) as int) + 1 - (size - size(common))")
    keys = stored(shared.where(first > 0).select(
        "member", "label", "size", F.posexplode(F.slice("common", 1, first)).alias("at", "key"),
        (F.col("size") - F.size("common")).alias("own"))
        .select("member", "label", "size", F.col("key.shingle").alias("shingle"),
                (F.col("size") - F.col("own") - F.col("at")).alias("rest")), "rare-shingles")
    # within a shingle, one member of each pair is outside its most frequent component
    counts = keys.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("shingle").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                         F.count("*").alias("labels")).where("labels > 1").drop("labels")
    keys = keys.join(main, "shingle").withColumn("outside", F.expr("label != main")).drop("main")
    smaller = keys.where(f"{100 + percent} * rest >= {2 * percent} * size").withColumn(
        "band", F.explode(F.sequence(_size_band(F.col("size"), percent), _size_band(F.col("size") * (100 / percent) + 1, percent)))) \
        .select("shingle", "band", *[F.col(c).alias(f"{c}_x") for c in ("member", "label", "size", "rest", "outside")])
    larger = keys.withColumn("band", _size_band(F.col("size"), percent))
    met = smaller.where("outside_x").join(larger, ["shingle", "band"]) \
        .unionByName(smaller.where("not outside_x").join(larger.where("outside"), ["shingle", "band"]))
    enough = f"{100 + percent} * least(rest, rest_x) >= {percent} * (size + size_x)"
    return (met.where("label != label_x and size_x <= size").where(enough)
            .select(F.least("member", "member_x").alias("a"), F.greatest("member", "member_x").alias("b")).distinct())


def _size_band(size: Column, percent: int) -> Column:
    """Number of the band of set sizes; linked sets are in the same or in neighbouring ones."""
    return F.floor(F.log(size) / max(math.log(100 / percent), 0.01))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` %.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Returns
    for every input row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id reachable over links, its own included) and ``kept`` (it is that id).

    Null and empty texts have no shingles and link with nothing.  Rows without
    an id link with nothing either: their ``component_id`` is null and they are
    kept.  Rows that repeat an id share its node.  A pair at the threshold goes
    unseen with a probability below 1 in 10,000, as no band key agrees.
    """
    rows = stored(sketches(docs, shingle_words), "sketches")
    linked = rows.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    reps = linked.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keyed = reps.select(F.explode("bands").alias("band"), F.col("doc_id").alias("member")).distinct()
    crowded = keyed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = stored(keyed.join(crowded, "band"), "band-members")
    sets = stored(_full_sets(docs, members.select(F.col("member").alias("doc_id")).distinct(), shingle_words),
                  "shingle-sets")

    central = _links(_central_pairs(members), reps, sets, percent)
    remaining = _links(_remaining_pairs(members, connected_components(central), sets, percent), reps, sets, percent)
    labels = connected_components(central.union(remaining))
    result = rows.join(classes, ["set_a", "set_b", "n_shingles"], "left") \
        .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Documents of the corpus that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
