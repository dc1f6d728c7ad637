"""Find secrets in texts: known forms, and tokens that look randomly drawn.

Every long token goes through a battery of tests for the encoding that its
characters suggest: even use of the alphabet (chi-squared), the number of runs
above and below its middle, and the correlation of neighbours.  Three times the
least of their chances bounds the chance that random characters look as regular.

An ordinary word may pass these, the shorter the easier.  So the chance is
multiplied by how much likelier random characters give the token than ordinary
words do, going by which character follows which in the short words of all
texts.  An ordinary word reaches a product of x with a chance of at most 1 / x.
Benjamini and Hochberg's procedure on these chances keeps the false discoveries
of each range of lengths below ``FALSE_SHARE``, so that a single random key is
found among many words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import text_slices

BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                     r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# A text that fails these holds no such span; they scan much faster.
_HINTS = (r"(?i)(?:passwo?r?d|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=-]{12}", r"AKIA[A-Z0-9]{14}",
          r"[0-9a-f]{16}", r"[A-Za-z0-9+/_-]{20}")

LENGTHS = (20, 28, 40, 64)  # lower bounds of the ranges
LEVELS = 800
LEVEL_STEP = 0.25  # of the logarithm of a chance
FALSE_SHARE = 0.05
LEAST_RANDOMNESS = 0.001
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest alphabet to the widest.
_ALPHABETS = [_DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _LOWER.upper(), _LOWER.upper() + "234567",
              _DIGITS + _LOWER, _LOWER.upper() + _LOWER, _LOWER.upper() + _LOWER + _DIGITS,
              _LOWER.upper() + _LOWER + _DIGITS + "+/", _LOWER.upper() + _LOWER + _DIGITS + "-_",
              _LOWER.upper() + _LOWER + _DIGITS + "+/-_"]
_SETS = [(frozenset(alphabet), {char: i for i, char in enumerate(alphabet)}) for alphabet in _ALPHABETS]

_CHARS = _ALPHABETS[-1]
# The place of each byte in _CHARS; all others count as one more character.
_CODES = np.full(256, len(_CHARS), np.int64)
_CODES[np.frombuffer(_CHARS.encode(), np.uint8)] = np.arange(len(_CHARS))
_PRIOR_PAIRS = 100  # weight of the expected shares, in pairs a character


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """The chance that random characters of a token's encoding look as regular as it does, by all tests together."""
    used = set(token)
    places = next(index for alphabet, index in _SETS if used <= alphabet)
    values = np.array([places[char] for char in token])
    size, count = len(places), len(values)
    even = size / count * float((np.bincount(values) ** 2.0).sum()) - count
    spread = 2 / (9 * (size - 1))
    uneven = 0.5 * math.erfc(((even / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = values >= size / 2
    above, below = int(high.sum()), int(count - high.sum())
    if not above or not below:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * above * below / count
    variance = max((expected - 1) * (expected - 2) / (count - 1), 1e-9)
    centred = values - values.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum())
    return min(1.0, 3 * min(uneven, _two_sided((runs - expected) / math.sqrt(variance)),
                            _two_sided(correlation * math.sqrt(count))))


def _hinted(texts: pa.Array) -> list[np.ndarray]:
    return [np.asarray(pc.match_substring_regex(texts, hint)) for hint in _HINTS]


def _base_spans(text: str, hints: tuple[bool, ...]) -> list[tuple[int, int, str, int]]:
    """``(start, order, kind, end)`` of the known forms: leftmost matches of each kind that are long enough."""
    spans = []
    if hints[0]:
        spans += [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if hints[1]:
        spans += [(m.start(), 1, "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if hints[2]:
        spans += [(m.start(), 2, "hex", m.end()) for m in _HEX.finditer(text) if len(m[0]) >= 16]
    return spans


def _tokens(text: str, spans: list[tuple]) -> Iterator[tuple[re.Match, int]]:
    """Long tokens with letters outside ``spans``, with their range of lengths."""
    for match in _TOKEN.finditer(text):
        if not any(start < match.end() and match.start() < end for start, _, _, end in spans):
            if any(c.isalpha() for c in match[0]):
                yield match, int(np.searchsorted(LENGTHS, len(match[0]), side="right")) - 1


def _expected_pairs() -> np.ndarray:
    """For each character, the shares of those that follow it in ordinary words, before any text is seen."""
    kinds = [_LOWER, _LOWER.upper(), _DIGITS, "+/-_"]
    follow = [[0.93, 0.01, 0.01, 0.05], [0.45, 0.48, 0.02, 0.05], [0.1, 0.05, 0.7, 0.15], [0.6, 0.2, 0.15, 0.05]]
    shares = np.zeros((len(_CHARS) + 1, len(_CHARS) + 1))
    for kind, row in zip(kinds, follow):
        for other, share in zip(kinds, row):
            shares[np.ix_([_CHARS.index(c) for c in kind], [_CHARS.index(c) for c in other])] = share / len(other)
    return shares


def word_model(docs: DataFrame) -> np.ndarray:
    """Logarithms of the chance that one character follows another in the words of all texts, long tokens left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(_CHARS) + 1) ** 2, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                for text in pc.replace_substring_regex(texts, _TOKEN.pattern, " "):
                    codes = _CODES[np.frombuffer((text.as_py() or "").encode(), np.uint8)]
                    for start in range(0, len(codes) - 1, 1 << 20):
                        part = codes[start:start + (1 << 20) + 1]
                        seen += np.bincount(part[:-1] * (len(_CHARS) + 1) + part[1:], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], names=["pair", "times"])

    pairs = np.zeros((len(_CHARS) + 1) ** 2)
    for row in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "pair int, times long") \
            .groupBy("pair").agg(F.sum("times").alias("times")).collect():  # at most one row per pair of characters
        pairs[row.pair] = row.times
    pairs = pairs.reshape(len(_CHARS) + 1, -1)[:-1, :-1]
    shares = pairs + _PRIOR_PAIRS * _expected_pairs()[:-1, :-1]
    return np.log(shares / shares.sum(axis=1, keepdims=True))


def surprise(token: str, model: np.ndarray) -> float:
    """Logarithm of the evidence that a token is random: the battery's chance times how much likelier than from words it is.

    An ordinary word reaches a value of x with a chance of at most exp(-x).
    Tokens below ``LEAST_RANDOMNESS`` have no evidence at all.
    """
    codes = _CODES[np.frombuffer(token.encode(), np.uint8)]
    used = set(token)
    size = next(len(index) for alphabet, index in _SETS if used <= alphabet)
    gain = -float(model[codes[:-1], codes[1:]].sum()) - (len(codes) - 1) * math.log(size)
    chance = randomness(token) if gain > 0 else 0.0
    return max(0.0, gain + math.log(chance)) if chance >= LEAST_RANDOMNESS else 0.0


def _level(token: str, model: np.ndarray) -> int:
    return min(LEVELS, int(surprise(token, model) / LEVEL_STEP))


def random_levels(docs: DataFrame, model: np.ndarray) -> tuple[int, ...]:
    """The level of surprise that a token of each range of lengths needs, from all texts; over ``LEVELS`` where none suffices."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(LENGTHS), LEVELS + 1), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                hints = _hinted(texts)
                for row in np.flatnonzero(hints[3]):
                    text = texts[row].as_py()
                    for match, lengths in _tokens(text, _base_spans(text, tuple(h[row] for h in hints))):
                        seen[lengths, _level(match[0], model)] += 1
        at = np.argwhere(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at[:, i].astype(np.int32)) for i in range(2)] + [pa.array(seen[seen > 0])],
                                         names=["lengths", "level", "tokens"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        count, "lengths int, level int, tokens long").groupBy("lengths", "level") \
        .agg(F.sum("tokens").alias("tokens")).collect()  # at most lengths x levels rows
    seen = np.zeros((len(LENGTHS), LEVELS + 1))
    for row in rows:
        seen[row.lengths, row.level] = row.tokens
    passing = seen[:, ::-1].cumsum(axis=1)[:, ::-1]
    chance = np.exp(-LEVEL_STEP * np.arange(LEVELS + 1))
    good = (passing > 0) & (passing[:, :1] * chance <= FALSE_SHARE * passing)
    return tuple(int(np.argmax(row)) if row.any() else LEVELS + 1 for row in good)


def secret_spans(text: str, hints: tuple[bool, ...], levels: tuple[int, ...], model: np.ndarray) -> list[tuple[int, int, str, int]]:
    """All secrets of a text by start, then kind."""
    spans = _base_spans(text, hints)
    if hints[3] and min(levels) <= LEVELS:
        spans += [(m.start(), 3, "random", m.end()) for m, lengths in _tokens(text, spans)
                  if levels[lengths] <= LEVELS and _level(m[0], model) >= levels[lengths]]
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` of every row: an array of ``(start, order, kind, end)``.

    Positions are code points of the whole text, the end exclusive.  Null and
    empty texts have none.
    """
    model = word_model(docs)
    levels = random_levels(docs, model)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                hints = np.stack(_hinted(texts), axis=1)
                found = [[dict(zip(("start", "order", "kind", "end"), span))
                          for span in secret_spans(texts[row].as_py(), tuple(hint), levels, model)] if hint.any() else []
                         for row, hint in enumerate(hints)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, spans_type)],
                                                 names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(find, "doc_id long, found array<struct<start:long,order:int,kind:string,end:long>>")


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with each secret in ``text`` replaced by ``mark``; null texts stay null."""
    model = word_model(docs)
    levels = random_levels(docs, model)
    column = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                hints = np.stack(_hinted(texts), axis=1)
                new = part.column(column).to_pylist()
                for row in np.flatnonzero(hints.any(axis=1)):
                    kept, done = [], 0
                    for start, _, _, end in secret_spans(new[row] or "", tuple(hints[row]), levels, model):
                        if end > done:
                            kept += [new[row][done:start], mark] if start >= done else []
                            done = end
                    if kept:
                        new[row] = "".join(kept) + new[row][done:]
                columns = list(part.columns)
                columns[column] = pa.array(new, part.column(column).type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(replace, docs.schema)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark, folder: str) -> DataFrame:
    """Counts, a checksum of the spans of known forms, and all spans, per document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *map(_count, BASE_KINDS),
                        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
