import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rsvpflow.llm.words import distinct, text_slices, word_hashes


def test_word_hashes_tell_words_apart_wherever_they_stand():
    words = ["a", "b", "ab", "ba", "é", "a" * 32, "a" * 33, "é" * 40, "aa"]
    hashes = word_hashes(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert (word_hashes(pa.array(words).slice(4, 4)) == hashes[4:8]).all()
    assert len(word_hashes(pa.array([], pa.string()))) == 0


def test_distinct():
    assert distinct(np.array([3, 1, 3, 2, 1])).tolist() == [1, 2, 3] and len(distinct(np.array([]))) == 0


def test_a_batch_of_long_texts_is_handled_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"text": [None, "Ab " * 1000, ""] * 4000})
    slices = list(text_slices(batch, "text"))
    assert sum((texts.to_pylist() for _, texts in slices), []) == ["", "Ab " * 1000, ""] * 4000
    assert all(part.num_rows == len(texts) for part, texts in slices)
    assert max(pc.sum(pc.binary_length(texts)).as_py() for _, texts in slices) <= 4 << 20
