"""Remove passages that already stand earlier in the corpus.

A passage is repeated if ``PASSAGE`` consecutive words occurred before: in a
document of smaller id, or earlier in the same one.

Recompression finds them.  Each round splits all symbols by their name into
left and right ones and joins every left symbol with a right one after it; the
pair is named by what it holds, so equal text gets equal names in all documents
without asking anybody.  Equal neighbours never join, and a run of them is
named once.  After two rounds a symbol holds up to four words and depends on at
most three more on either side, so equal passages share their inner symbols.
Each passage is represented by the smallest of these, with its surroundings.
Only where such a representative occurs again are all passages compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.storage import stored
from rsvpflow.llm.words import mixed, split_words, text_slices, window_hashes, word_hashes

PASSAGE = 20
# Words on either side that a symbol of the second round depends on, and the words of such a symbol.
MARGIN, SYMBOL = 3, 4
_CONTEXT = SYMBOL + 2 * MARGIN
_CHOICE = PASSAGE - _CONTEXT + 1
_SLICE_BYTES = 4 << 20
_SPACE = pa.scalar(" ", pa.large_string())
_NEVER = np.uint64(2**64 - 1)


def _joined(names: np.ndarray, starts: np.ndarray, first: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: join left symbols with right ones behind them.  ``first`` marks a document's first symbol."""
    left = (mixed(names + np.uint64(seed)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), bool)  # with the symbol before
    joins[1:] = left[:-1] & ~left[1:] & ~first[1:]
    kept = np.flatnonzero(~joins)
    pair = np.zeros(len(names), bool)
    pair[:-1] = joins[1:]
    new = names.copy()
    at = np.flatnonzero(pair)
    new[at] = mixed(names[at] * np.uint64(3) + mixed(names[at + 1]))
    return new[kept], starts[kept], first[kept]


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``size`` neighbouring values."""
    reach, done = values, 1
    while done * 2 <= size:
        reach, done = choose(reach[:len(reach) - done], reach[done:]), done * 2
    return choose(reach[:len(values) - size + 1], reach[size - done:]) if size > done else reach


def representatives(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names that stand for the passages of each document.

    Every passage holds at least one position, which depends on its words only.
    """
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.zeros(len(words), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    _, starts, first = _joined(*_joined(words, np.arange(len(words)), first, 1), 2)
    names = window_hashes(words, _CONTEXT)
    at = starts - MARGIN
    at = at[(at >= 0) & (at < len(names))]
    rank = np.full(len(words), _NEVER)
    rank[at] = names[at]
    whole = np.zeros(len(words), bool)  # a passage starts here and ends in the same document
    sizes = np.diff(bounds)
    whole[:len(words)] = np.arange(len(words)) + PASSAGE <= np.repeat(bounds[1:], sizes)
    least = np.zeros(len(words) + _CHOICE - 1, np.uint64)
    least[_CHOICE - 1:len(words)] = np.where(whole[:len(words) - _CHOICE + 1], _sliding(rank, _CHOICE, np.minimum), 0)
    chosen = np.flatnonzero((_sliding(least, _CHOICE, np.maximum) == rank) & (rank != _NEVER))
    return chosen, rank[chosen]


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    codes, bounds, dictionary = split_words(texts)
    return (word_hashes(dictionary)[codes] if len(dictionary) else np.empty(0, np.uint64)), bounds, dictionary, codes


def _own_names(names: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names to shuffle by, and which of them are known to occur again.

    A name met several times here needs no other rows to show that.  Its first
    row keeps the name, for the sake of other slices; the rest get random names,
    so that a frequent passage is spread over all tasks.
    """
    _, first, kind, rows = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    rest = np.ones(len(names), bool)
    rest[first] = False
    spread = mixed(names + mixed(np.arange(1, len(names) + 1, dtype=np.uint64)))
    return np.where(rest, spread, names), (rows[kind] > 1) | (runs > 1)


def _find_representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text", _SLICE_BYTES):
            words, bounds, _, _ = _hashed_words(texts)
            at, names = representatives(words, bounds)
            row = np.searchsorted(bounds, at, side="right") - 1
            at = at - bounds[row]
            # a run of equal names becomes one row with its extent
            new = np.ones(len(at), bool)
            new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
            starts = np.flatnonzero(new)
            runs = np.diff(np.append(starts, len(at)))
            names, again = _own_names(names[starts], runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), part.column("doc_id").take(pa.array(row[starts])),
                 pa.array(at[starts].astype(np.int32)), pa.array(runs.astype(np.int32)), pa.array(again)],
                names=["name", "doc_id", "at", "run", "again"])


def _passages(words: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of all passages around the spots, and whether each is the document's first of its kind."""
    near = np.zeros(len(words) + 1, np.int32)
    starts, runs = spots >> 32, spots & 0xFFFFFFFF
    np.add.at(near, np.maximum(starts - _CHOICE + 1, 0), 1)
    np.add.at(near, starts + runs, -1)
    at = np.flatnonzero(np.cumsum(near[:-1])[:max(len(words) - PASSAGE + 1, 0)])
    hashes = window_hashes(words, PASSAGE)[at]
    first = np.zeros(len(at), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return at, hashes, first


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, "text", _SLICE_BYTES):
            words, bounds, _, _ = _hashed_words(texts)
            for row, spots in enumerate(part.column("spots")):
                at, hashes, first = _passages(words[bounds[row]:bounds[row + 1]], np.asarray(spots.values))
                ids = np.full(int(first.sum()), part.column("doc_id")[row].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(ids, pa.int64()), pa.array(at[first].astype(np.int32))],
                    names=["passage", "doc_id", "at"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of passages that did not occur first here."""
    for batch in batches:
        for part, texts in text_slices(batch, "text", _SLICE_BYTES):
            words, bounds, dictionary, codes = _hashed_words(texts)
            masks = []
            for row, (spots, firsts) in enumerate(zip(part.column("spots"), part.column("firsts"))):
                own = slice(bounds[row], bounds[row + 1])
                covered = np.zeros(bounds[row + 1] - bounds[row] + 1, np.int32)
                if spots.is_valid:
                    at, _, _ = _passages(words[own], np.asarray(spots.values))
                    again = at[~np.isin(at, np.asarray(firsts.values))] if firsts.is_valid else at
                    covered[again] += 1
                    np.add.at(covered, again + PASSAGE, -1)
                masks.append(np.cumsum(covered[:-1]) == 0)
            ends = np.cumsum([0, *(mask.sum() for mask in masks)])
            kept = pa.LargeListArray.from_arrays(pa.array(ends), dictionary.take(pa.array(codes[np.concatenate(masks)])))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(ends)),
                 pc.binary_join(kept, _SPACE).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Texts without the words of repeated passages.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words,
    joined by one space) for every input row.  With ``digest``, the text is
    replaced by its ``kept_sha256``, which spares the store the untouched texts.

    Null texts have no words.  Rows without an id are compared with nothing and
    stay whole.  Rows that repeat an id are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(docs.where("doc_id is not null").mapInArrow(
        _find_representatives, "name long, doc_id long, at int, run int, again boolean"), "passage-names")
    again = found.groupBy("name").agg(F.count("*").alias("rows"), F.max("again").alias("known")) \
        .where("rows > 1 or known").select("name")
    spots = found.join(again, "name").groupBy("doc_id").agg(
        F.collect_set((F.shiftleft(F.col("at").cast("long"), 32) + F.col("run"))).alias("spots"))
    marked = docs.join(spots, "doc_id", "left")
    schema = "doc_id long, n_words long, n_removed long, text string"
    value = F.sha2("text", 256).alias("kept_sha256") if digest else F.col("text")
    columns = ["doc_id", "n_words", "n_removed", value]
    rows = stored(_with_untouched(marked, digest), "marked-documents")
    touched = rows.where("spots is not null").select("doc_id", "text", "spots")
    firsts = (touched.mapInArrow(_find_passages, "passage long, doc_id long, at int")
              .groupBy("passage").agg(F.min("doc_id").alias("doc_id"), F.min_by("at", "doc_id").alias("at"))
              .groupBy("doc_id").agg(F.collect_list("at").alias("firsts")))
    changed = touched.join(firsts, "doc_id", "left").mapInArrow(_remove, schema).select(columns)
    return rows.where("spots is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"),
                                              "kept_sha256" if digest else "text").union(changed)


def _with_untouched(marked: DataFrame, digest: bool) -> DataFrame:
    """Finish the documents without any repeated representative; the others keep text and spots."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", _SLICE_BYTES):
                spots = part.column("spots")
                trimmed = pc.ascii_trim_whitespace(texts)
                words = pc.ascii_split_whitespace(trimmed)
                counts = pc.if_else(pc.equal(trimmed, ""), 0, pc.list_value_length(words)).cast(pa.int64())
                result = pc.if_else(spots.is_valid(), texts, pc.binary_join(words, _SPACE)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, result, spots],
                                                 names=["doc_id", "n_words", "text", "spots"])

    rows = marked.select("doc_id", "text", "spots").mapInArrow(
        finish, "doc_id long, n_words long, text string, spots array<long>")
    if not digest:
        return rows
    untouched = F.col("spots").isNull()
    return rows.select("doc_id", "n_words", F.when(~untouched, F.col("text")).alias("text"), "spots",
                       F.when(untouched, F.sha2("text", 256)).alias("kept_sha256"))


def unrepeated_documents(spark, folder: str) -> DataFrame:
    """What stays of each document without passages that stand earlier in the corpus."""
    return without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), digest=True)
