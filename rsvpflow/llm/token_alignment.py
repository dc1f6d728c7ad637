"""Align the tokens of two tokenizers: which token of one stands for which of the other.

Each distinct text is tokenised and aligned once, however often it occurs, and
its token pairs count as often as it does.  A text is cut into groups of tokens
where tokens of both end; all tokens of a group are linked.  Neither tokenizer
joins text across a space that follows another character, so the words between
such spaces are aligned once for many texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rsvpflow.llm.storage import stored
from rsvpflow.llm.words import text_slices

_WORDS = re.compile(r"(?<=\S)(?= \s*\S)")
_WORDS_AT_ONCE = 2_000
# Groups of up to so many links have them listed one by one.
_SHORT = 400
_SLICE_BYTES = 1 << 20
_PAIR_BYTES = 4 << 20
# Rows of the table of pairs that a task holds at a time, and at most one token's pairs more.
PAIRS_AT_ONCE = 2_000_000
_ALIGNED = ("digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs binary, times binary")


def _byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _joined(strings: pa.Array, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each count, that many of the chosen strings put together."""
    if not len(chosen):
        return pa.array([b""] * len(counts), pa.large_binary())
    taken = strings.take(pa.array(chosen))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:]
    bounds = ends[np.concatenate(([0], np.cumsum(counts)))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), taken.buffers()[2]])


class Words(NamedTuple):
    """Alignment of distinct words: a number per word, and the pairs of all words in their order."""

    same: np.ndarray  # both tokenizers give the word back; if not, it has no tokens here
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    shown: pa.Array  # the groups as text, each with its end mark


class TokenAligner:
    """Aligned tokens of texts, by a byte-level tokenizer A and a word-piece tokenizer B with byte fallback.

    A pair of ids is written as one number, ``a * b_size + b``.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte_of = _byte_of_character()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        self.a_size, self.b_size = len(a_bytes), self.b.get_piece_size()
        b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(self.b.id_to_piece, range(self.b_size)))]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.a_lengths, self.b_lengths = np.array([*map(len, a_bytes)]), np.array([*map(len, b_bytes)])
        # each id as it stands inside a group's half, at the end of the A half and at the end of the group
        self.shown = pa.array([f"{i}{mark}".encode() for i in range(max(self.a_size, self.b_size)) for mark in ",|;"], pa.large_binary())

    def _encoded(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of all words and their number per word, of A and then of B."""
        parts = [words[start:start + _WORDS_AT_ONCE] for start in range(0, len(words), _WORDS_AT_ONCE)]
        for encode in (lambda part: [e.ids for e in self.a.encode_batch_fast(part, add_special_tokens=False)],
                       lambda part: self.b.encode([word[1:] for word in part], num_threads=1)):
            ids, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in map(encode, parts):
                counts.append(np.fromiter(map(len, part), np.int64, len(part)))
                ids.append(np.fromiter(chain.from_iterable(part), np.int64, counts[-1].sum()))
            yield np.concatenate(ids), np.concatenate(counts)

    def align_words(self, words: list[str]) -> Words:
        """Cut the tokens of each word into groups where tokens of A and B both end."""
        (a, n_a), (b, n_b) = self._encoded(words)
        text = pa.array(words, pa.large_string()).cast(pa.large_binary())
        same = np.asarray(pc.and_(pc.equal(_joined(self.a_bytes, a, n_a), text), pc.equal(_joined(self.b_bytes, b, n_b), text)))
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        n_a, n_b = n_a * same, n_b * same

        # the words that are left have as many bytes in A as in B, so that places in all of them together agree
        ends_a, ends_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        is_end = np.zeros((2, ends_a[-1] + 1 if len(a) else 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        before_a, before_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        word = np.repeat(np.arange(len(words)), n_a)

        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + before_b[group_a]] = a * 3 + last_a
        shown[np.arange(len(b)) + (before_a + size_a)[group_b]] = b * 3 + 2 * last_b

        long = size_a * size_b > _SHORT
        partners = np.where(long, 0, size_b)[group_a]
        at = np.repeat(before_b[group_a] - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        owners, pairs = [np.repeat(word, partners)], [np.repeat(a * self.b_size, partners) + b[at]]
        times = [np.ones(len(at), np.int64)]
        for group in np.flatnonzero(long):  # many links, but no more pairs than the vocabularies allow
            start_a, start_b = before_a[group], before_b[group]
            own_a, times_a = np.unique(a[start_a:start_a + size_a[group]], return_counts=True)
            own_b, times_b = np.unique(b[start_b:start_b + size_b[group]], return_counts=True)
            pairs.append(np.add.outer(own_a * self.b_size, own_b).ravel())
            times.append(np.outer(times_a, times_b).ravel())
            owners.append(np.full(len(pairs[-1]), word[start_a]))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable") if long.any() else slice(None)
        return Words(same, n_a, n_b, np.bincount(word[last_a], minlength=len(words)), np.bincount(owner, minlength=len(words)),
                     np.concatenate(pairs)[order], np.concatenate(times)[order], _joined(self.shown, shown, n_a + n_b))

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Of each text: numbers of A tokens, B tokens and groups, digest of the groups, pairs and their times in it."""
        split = [_WORDS.split(" " + text) if text else [] for text in texts]
        code_of = {word: code for code, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        words = self.align_words(list(code_of))
        codes = np.fromiter(map(code_of.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        text = np.repeat(np.arange(len(texts)), sizes)
        sums = [np.bincount(text, column[codes], len(texts)).astype(np.int64).tolist() for column in (words.n_a, words.n_b, words.n_groups)]
        changed = np.bincount(text, ~words.same[codes], len(texts)) > 0

        # the pairs of all texts, put together and ordered by text and pair
        counts = words.n_pairs[codes]
        at = np.repeat((np.cumsum(words.n_pairs) - words.n_pairs)[codes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        span = self.a_size * self.b_size
        keys = np.repeat(text, counts) * span + words.pairs[at]
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys = keys[starts]
        total = np.add.reduceat(words.times[at][order], starts) if len(starts) else keys
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * span)
        shown = _joined(words.shown, codes, sizes)
        for i in range(len(texts)):
            if not sizes[i] or changed[i]:
                yield 0, 0, 0, "", b"", b""
                continue
            own = slice(bounds[i], bounds[i + 1])
            yield (*(column[i] for column in sums), hashlib.sha256(memoryview(shown[i].as_buffer())[:-1]).hexdigest(),
                   (keys[own] - i * span).tobytes(), total[own].tobytes())


def aligned_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per distinct text of ``docs``: its SHA-256 digest, how often it occurs, and its alignment.

    ``pairs`` holds the distinct pairs of linked ids and ``times`` how often
    each is linked, both as 64-bit integers.  Null and empty texts are left
    out; so are those that a tokenizer changes.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        aligner = TokenAligner(a_path, b_path)
        for batch in batches:
            for part, texts in text_slices(batch, "text", _SLICE_BYTES):
                rows = [(digest, copies, n_a, n_b, n_groups, int(np.frombuffer(times, np.int64).sum()), groups, pairs, times)
                        for digest, copies, (n_a, n_b, n_groups, groups, pairs, times)
                        in zip(part.column("digest").to_pylist(), part.column("copies").to_pylist(), aligner.align(texts.to_pylist()))
                        if n_a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                     names=[field.split()[0] for field in _ALIGNED.split(", ")])

    texts = (docs.select(F.col("text").cast("string").alias("text")).where("text != ''")
             .groupBy("text").agg(F.count(F.lit(1)).alias("copies")))
    return texts.select("text", "copies", F.sha2("text", 256).alias("digest")).mapInArrow(align, _ALIGNED)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose ``pairs`` take about ``_PAIR_BYTES`` together; one longer row stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("pairs")).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + _PAIR_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, docs)``: how many documents hold each pair of ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            held = [np.frombuffer(pairs.as_py(), np.int64) for pairs in batch.column("pairs")]
            pairs, place = np.unique(np.concatenate(held), return_inverse=True)
            docs = np.zeros(len(pairs), np.int64)
            np.add.at(docs, place, np.repeat(batch.column("copies").to_numpy(), [len(own) for own in held]))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])

    return (aligned.select("copies", "pairs").mapInArrow(count, "pair long, docs long")
            .groupBy("pair").agg(F.sum("docs").alias("docs")))


def _ranges(sizes: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """Ranges of A ids, each from the first to the last, whose pairs reach ``most`` only with the last id."""
    ranges, first, held = [], None, 0
    for token, size in sizes:
        first = token if first is None else first
        held += size
        if held >= most:
            ranges.append((first, token))
            first, held = None, 0
    return ranges if first is None else [*ranges, (first, sizes[-1][0])]


def _measured(aligned: DataFrame, pairs: np.ndarray, docs: np.ndarray, b_size: int) -> DataFrame:
    """``(digest, n_best, count_sum)`` of each text over its links among the given pairs, which are in order."""
    starts = np.flatnonzero(np.diff(pairs // b_size, prepend=-1))
    best = docs == np.repeat(np.maximum.reduceat(docs, starts), np.diff(starts, append=len(pairs)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            rows = []
            for own, times in zip(batch.column("pairs"), batch.column("times")):
                own, times = np.frombuffer(own.as_py(), np.int64), np.frombuffer(times.as_py(), np.int64)
                inside = slice(*np.searchsorted(own, [pairs[0], pairs[-1] + 1]))
                at, times = np.searchsorted(pairs, own[inside]), times[inside]
                rows.append((int(times[best[at]].sum()), int((times * docs[at]).sum())))
            n_best, count_sum = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(n_best), pa.array(count_sum)],
                                             names=["digest", "n_best", "count_sum"])

    return aligned.select("digest", "pairs", "times").mapInArrow(measure, "digest string, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of every document agree between two tokenizers.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links to the B id that most documents
    link with the A id, ties included), ``count_sum`` (documents that hold a
    link's pair, summed over the links) and ``groups_sha256``.  Null and empty
    texts, and those that a tokenizer changes, have zeros and ''.  Repeated
    rows count as documents of their own; other columns are ignored.

    The table of pairs is bounded by both vocabularies, not by the corpus.  It is
    sent to the tasks by ranges of A ids, ``pairs_at_once`` rows at a time.  Both
    paths must be readable on every machine.
    """
    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()
    aligned = stored(aligned_texts(docs, a_path, b_path), "aligned")
    counts = stored(pair_counts(aligned).withColumn("a", F.floor(F.col("pair") / b_size)), "pairs")
    sizes = [tuple(row) for row in counts.groupBy("a").count().orderBy("a").collect()]  # one row per id of A
    parts = []
    for first, last in _ranges(sizes, pairs_at_once):
        table = counts.where(F.col("a").between(first, last)).select("pair", "docs").toArrow()
        pairs, seen = table.column("pair").to_numpy(), table.column("docs").to_numpy()
        order = np.argsort(pairs)
        parts.append(_measured(aligned, pairs[order], seen[order], b_size))
    measures = aligned.drop("pairs", "times", "copies")
    if parts:
        sums = reduce(DataFrame.union, parts).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        measures = measures.join(sums, "digest")
    else:
        measures = measures.withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.col("text").cast("string"), 256).alias("digest"))
    return rows.join(measures, "digest", "left").select(
        "doc_id", *[F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long")).alias(name) for name in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def token_alignment(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document under a byte-level and a word-piece tokenizer."""
    tokenizers = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                            os.path.join(tokenizers, "piece_bpe_32k.model"))
