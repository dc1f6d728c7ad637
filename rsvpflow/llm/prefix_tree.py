"""The tree of shared beginnings of conversations, and what storing them once would save.

A node is a distinct sequence of first turns.  It is known by a 128-bit digest,
to which every turn adds its own part.  Conversations are dealt into shards.  A
shard gives each of its nodes a slot by a minimal perfect hash, which keeps the
digest, so that another one isn't taken for it.  Numbers are scattered into flat
arrays over the slots and added up through the slots of the parents, from the
deepest nodes to the root.  The results of all shards add up to the tree's: what
counts once for a node is counted where its smallest conversation lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.storage import stored
from rsvpflow.llm.words import mixed

SHARD_ROWS = 500_000
_KEY, _PARENT = ["key", "second_key"], ["parent_key", "parent_second"]
_EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys, in rows of two 64-bit numbers.

    On each level, keys that share their place with no other are settled there;
    the rest go on to the next.  A key's slot is the number of settled places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # settled places, and the slots before each
        self.keys = np.empty_like(keys)
        settled = 0
        while len(keys):
            size = 2 * len(keys) + 1
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            before = settled + np.cumsum(alone) - alone
            own = alone[place]
            self.keys[before[place[own]]] = keys[own]
            self.levels.append((alone, before))
            settled += int(own.sum())
            keys = keys[~own]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
        return (mixed(mixed(keys[:, 0] + seed) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for one that isn't in the table."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            place = self._place(keys[rest], level, len(alone))
            settled = alone[place]
            found[rest[settled]] = before[place[settled]]
            rest = rest[~settled]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def _keys(rows: pd.DataFrame, names: list[str]) -> np.ndarray:
    return np.ascontiguousarray(rows[names].to_numpy(np.int64)).view(np.uint64)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Numbers of children, leaves and saved bytes below each node, as far as this shard knows them.

    ``rows`` has each conversation's place at each node (``owned`` is 0) and the
    nodes whose smallest conversation is in the shard (1).
    """
    keys = _keys(rows, _KEY)
    distinct = np.unique(keys.view("u8,u8")).view(np.uint64).reshape(-1, 2)
    table = SlotTable(distinct)
    slot, parent_slot = table.slots(keys), table.slots(_keys(rows, _PARENT))
    count = len(distinct)
    depth, parent = np.zeros(count, np.int64), np.full(count, -1, np.int64)
    depth[slot], parent[slot] = rows["depth"], parent_slot
    owned, size = rows["owned"].to_numpy() == 1, rows["bytes"].to_numpy(np.int64)
    leaves, saved, children = (np.zeros(count, np.int64) for _ in range(3))
    np.add.at(saved, slot, np.where(owned, -size, size))
    np.add.at(leaves, slot, (owned & rows["leaf"].to_numpy(bool)).astype(np.int64))
    below = owned & (rows["depth"].to_numpy() > 0)
    np.add.at(children, parent_slot[below], 1)
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for level in range(depth.max(), 0, -1):
        nodes = order[bounds[level]:bounds[level + 1]]
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])
    signed = table.keys.view(np.int64)
    return pd.DataFrame({"key": signed[:, 0], "second_key": signed[:, 1], "n_children": children, "n_leaves": leaves,
                         "saved_tokens": saved})


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; a node's rows follow one another, in order."""
    current, digest = None, None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in _KEY], axis=1)
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else []
        ids = pc.cast(batch.column("conv_id"), pa.string())
        done = []
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            text = ",".join(ids.slice(start, stop - start).to_pylist()).encode()
            key = tuple(keys[start].tolist())
            if key == current:
                digest.update(b"," + text)
            else:
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=[*_KEY, "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*current, digest.hexdigest())], names=[*_KEY, "ends_sha256"])


def prefix_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation at each of its beginnings, from none of its turns to all.

    A beginning's digest is the exclusive or of one hash per turn and place, so
    the running value of a window gives it, and a turn's own part leads back to its parent.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
              .withColumn("depth", F.row_number().over(in_order).cast("long"))
              .select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
                      F.xxhash64("depth", "role", "text").alias("part"), F.xxhash64("text", "depth", "role").alias("second_part")))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def running(name: str) -> Column:
        return F.bit_xor(name).over(so_far)

    nodes = (placed.withColumn("key", running("part")).withColumn("second_key", running("second_part"))
             .withColumn("length", F.max("depth").over(Window.partitionBy("conv_id")))
             .select("conv_id", "depth", "bytes", *_KEY, F.col("key").bitwiseXOR(F.col("part")).alias("parent_key"),
                     F.col("second_key").bitwiseXOR(F.col("second_part")).alias("parent_second"),
                     (F.col("depth") == F.col("length")).alias("ends")))
    none = F.lit(0).cast("long")
    with_turns = nodes.where("depth = 1").select("conv_id", F.lit(False).alias("turnless"))
    roots = (conversations.select("conv_id").where("conv_id is not null").distinct().join(with_turns, "conv_id", "left")
             .select("conv_id", none.alias("depth"), none.alias("bytes"), none.alias("key"), none.alias("second_key"),
                     none.alias("parent_key"), none.alias("parent_second"), F.coalesce("turnless", F.lit(True)).alias("ends")))
    return roots.unionByName(nodes)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, a null one first, and equal ones by role and text.  A null role
    or text is an empty one; rows without ``conv_id`` and other columns are
    ignored.  ``conversations`` (``conv_id``) may name further conversations,
    without turns.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id`` (that of the node with one turn less), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes below, or itself, that nothing follows),
    ``saved_tokens`` (bytes of text that storing each node below once saves, its
    own last turn included) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, in order, joined by commas).  Repeated
    conversations share all nodes; an empty table has no node.

    Only a single conversation's turns, and the ids that end in a single node, pass one task, a row at a time.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    named = turns.select("conv_id") if conversations is None else \
        turns.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")))
    rows = stored(prefix_rows(turns, named), "prefixes")
    nodes = stored(rows.groupBy(*_KEY, *_PARENT, "depth", "bytes")
                   .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("ends").alias("leaf")), "nodes")
    shards = rows.count() // shard_rows + 1
    shared = [F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), *_KEY, *_PARENT, "depth", "bytes"]
    sums = (rows.select(*shared, F.lit(False).alias("leaf"), F.lit(0).alias("owned"))
            .union(nodes.select(*shared, "leaf", F.lit(1).alias("owned")))
            .groupBy("shard").applyInPandas(_add_up, "key long, second_key long, n_children long, n_leaves long, saved_tokens long")
            .groupBy(*_KEY).agg(*[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]))
    ends = (rows.where("ends").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(_digest_ids, "key long, second_key long, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("second_key").alias("parent_second"),
                           (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, _KEY).join(ends, _KEY, "left").join(parents, [*_PARENT, "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_EMPTY_DIGEST)).alias("ends_sha256")))
