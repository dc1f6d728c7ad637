"""Pack documents into training sequences of a fixed number of tokens.

Documents become token ids, are cut where they exceed a sequence, and their
pieces are put together so that few sequences are needed.  Which lengths go
together depends only on how many pieces there are of each length, a table of
at most ``capacity`` rows.  ``fill_patterns`` solves that table; Spark then
places every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from rsvpflow.llm.storage import stored
from rsvpflow.llm.words import split_words, text_slices

CAPACITY = 2048
# Words whose ids a Python worker remembers at a time.
_REMEMBERED_WORDS = 1_200_000
_WORDS_AT_ONCE = 20_000
_SLICE_BYTES = 1 << 20
# Parts into which the pieces of one length are dealt, so that a common length is ranked by many tasks.
_PARTS = 64


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins text across white space.

    Words repeat, so each is encoded once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids: one text of all words is encoded, and an id
        belongs to the word in which its characters start."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        first = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64, len(encoding))
        data = np.array(encoding.ids, np.uint32).tobytes()
        cuts = (4 * np.searchsorted(first, starts)).tolist()
        return zip(words, (data[a:b] for a, b in zip(cuts, cuts[1:])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds of each text's ids."""
        codes, bounds, dictionary = split_words(texts)
        if not len(codes):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        words = dictionary.to_numpy(zero_copy_only=False).tolist()  # many times quicker than to_pylist
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        for start in range(0, len(new), _WORDS_AT_ONCE):
            part = new[start:start + _WORDS_AT_ONCE]
            for i, (word, found) in zip(part, self._encoded([words[i] for i in part])):
                ids[i] = self.known[word] = found
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        counts = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], counts) + np.arange(ends[-1])
        return flat[source], ends[bounds]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  Null and empty texts have ``end_id`` alone.  ``tokenizer_path``
    must be readable on every machine.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part, texts in text_slices(batch, "text", _SLICE_BYTES):
                ids, bounds = tokenizer.encode(texts)
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                last = start + length == sizes[row]
                begin = bounds[row] + start
                stop = begin + length - last
                values = [bytes(data[4 * a:4 * b]) + end if final else bytes(data[4 * a:4 * b])
                          for a, b, final in zip(begin, stop, last)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(values, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _complement(left: np.ndarray, gap: int, parts: int) -> tuple[int, ...] | None:
    """Up to ``parts`` available lengths that add up to ``gap``, as few and as even as can be."""
    if left[gap] > 0:
        return (gap,)
    if parts > 1:
        low = np.arange(1, gap // 2 + 1)
        fits = low[(left[low] > 0) & (left[gap - low] > (low == gap - low))]
        if len(fits):
            return int(gap - fits[-1]), int(fits[-1])
    if parts > 2:
        for largest in range(gap - 2, (gap + 2) // 3 - 1, -1):
            if left[largest] > 0:
                left[largest] -= 1
                rest = _complement(left, gap - largest, 2)
                left[largest] += 1
                if rest and len(rest) == 2:
                    return largest, *rest
    return None


Patterns = list[tuple[tuple[int, ...], int]]


def _use(left: np.ndarray, lengths: list[int], patterns: Patterns) -> None:
    """Fill as many sequences with these lengths as there are pieces for."""
    times = min(int(left[length]) // lengths.count(length) for length in set(lengths))
    for length in lengths:
        left[length] -= times
    patterns.append((tuple(lengths), times))


def _exact_patterns(left: np.ndarray, capacity: int) -> tuple[Patterns, np.ndarray]:
    """Sequences that up to four pieces fill exactly, and how many pieces of each length remain."""
    patterns: Patterns = []
    remaining = np.zeros_like(left)
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            rest = () if length == capacity else _complement(left, capacity - length, 3)
            left[length] += 1
            if rest is None:
                remaining[length], left[length] = left[length], 0
            else:
                _use(left, [length, *rest], patterns)
    return patterns, remaining


def _best_fit_patterns(left: np.ndarray, capacity: int) -> Patterns:
    """From the longest piece down, fill each gap with the longest piece that fits."""
    patterns: Patterns = []
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            lengths, gap = [length], capacity - length
            left[length] -= 1
            while gap and len(fits := np.flatnonzero(left[:gap + 1])):
                lengths.append(int(fits[-1]))
                left[fits[-1]] -= 1
                gap -= lengths[-1]
            np.add.at(left, lengths, 1)
            _use(left, lengths, patterns)
    return patterns


def fill_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Ways to fill sequences, each as its lengths and how often it is used.

    From the longest length down, the gap that a piece leaves is filled exactly
    by one, two or three available lengths while there are such; each use takes
    as many as the counts allow.  The remaining pieces are packed best-fit.
    Where best-fit alone needs fewer sequences, as it may with few lengths, its
    patterns are taken.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    exact, remaining = _exact_patterns(left.copy(), capacity)
    return min(exact + _best_fit_patterns(remaining, capacity), _best_fit_patterns(left, capacity),
               key=lambda patterns: sum(times for _, times in patterns))


def _placements(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each length, ranges of ranks with the first sequence and the offset they go to."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row; all its
    columns are returned.  Sequences have no gaps between pieces.  Repeated
    rows are packed like any others; an empty table gives an empty one.
    """
    pieces = stored(pieces, "pieces")
    part = F.pmod(F.xxhash64(*pieces.columns), F.lit(_PARTS))
    dealt = pieces.withColumn("_part", part)
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_pieces"))
    per_part = sizes.collect()  # at most capacity x _PARTS rows
    counts: dict[int, int] = {}
    before: dict[tuple[int, int], int] = {}
    for row in sorted(per_part):
        before[row.length, row._part] = counts.get(row.length, 0)
        counts[row.length] = counts.get(row.length, 0) + row._pieces
    length, rank, sequence, offset = _placements(fill_patterns(counts, capacity))
    keys = (length << 40) + rank
    skipped = np.zeros((capacity + 1, _PARTS), np.int64)
    for (at, number), ranks in before.items():
        skipped[at, number] = ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            own = skipped[lengths, batch.column("_part").to_numpy()] + batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(keys, (lengths << 40) + own, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    within = Window.partitionBy("length", "_part").orderBy(F.xxhash64(*pieces.columns, F.lit(1)))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return dealt.withColumn("_rank", F.row_number().over(within)).mapInArrow(place, schema)


def packed_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
