"""Words of whole texts as numpy arrays, for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at a time inside a task; one longer text is handled on its own.
SLICE_BYTES = 4 << 20

# Random numbers for each place in a word and each byte there.
_BYTES = np.random.default_rng(20240301).integers(0, 2**64, (32, 256), dtype=np.uint64)
_MULTIPLIERS = (np.random.default_rng(20240229).integers(1, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def text_slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into slices of about ``size`` bytes of text, so that working
    memory does not follow the batch size.  Yields each slice with its texts,
    null texts being empty."""
    texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, of every text.

    Returns the words as indices into a dictionary, the bounds of each text's
    words in that array (one more than texts), and the dictionary.  ``lower``
    lower-cases A-Z only.
    """
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    filled = np.asarray(pc.binary_length(words)) > 0  # white space at an end leaves an empty word
    if not filled.all():
        words = words.filter(pa.array(filled))
        bounds = np.concatenate(([0], np.cumsum(filled)))[bounds]
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), bounds, encoded.dictionary


def word_hashes(dictionary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine.

    Short words have the sum of a random number per place and byte, taken for
    all words at once; longer ones are hashed one by one.
    """
    words = dictionary.cast(pa.large_binary())
    if not len(words):
        return np.empty(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    starts, sizes = ends[:-1], np.diff(ends)
    hashes = np.zeros(len(words), np.uint64)
    rest = np.flatnonzero(sizes <= len(_BYTES))
    for place, numbers in enumerate(_BYTES):
        rest = rest[sizes[rest] > place]
        hashes[rest] += numbers[data[starts[rest] + place]]
    for long in np.flatnonzero(sizes > len(_BYTES)):
        hashes[long] = xxhash.xxh3_64_intdigest(data[starts[long]:ends[long + 1]])
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words (given by their hashes)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count] * _MULTIPLIERS[0]
    for i in range(1, size):
        total += words[i:i + count] * _MULTIPLIERS[i]
    return mixed(total)
