"""Score texts for toxicity with a small recurrent network, trained here.

A word enters as an embedding of itself and one of its character sequences, so
that unseen forms of a word still count.  A bidirectional gated recurrent unit
reads windows of words, attention pools its states, and the window that looks
most toxic decides about the text.  All windows of the whole text are scored,
each overlapping the next by half.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import split_words, text_slices, word_hashes

WINDOW, STEP = 32, 16
BUCKETS = 1 << 14
EMBEDDING, HIDDEN = 12, 12
GRAM = 5
# Labelled texts of each class that the model is fitted on, and windows of each text used in one pass.
TEXTS_PER_CLASS = 1500
WINDOWS_PER_TEXT = 6
THRESHOLD = 0.3
# Text scored at a time: the network holds several hundred bytes for each word.
SLICE_BYTES = 1 << 20
_FAR = np.float32(-30)


@dataclass
class WordInputs:
    """Texts as words: windows index ``words``, whose embeddings come from their buckets."""

    words: np.ndarray       # bucket of each distinct word
    grams: np.ndarray       # buckets of the words' character sequences, one word after another
    gram_ends: np.ndarray
    windows: np.ndarray     # (windows, WINDOW) indices of distinct words; -1 beyond the text
    texts: np.ndarray       # text of each window

    def embedded(self, word_table: np.ndarray, gram_table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.words) + 1, 2 * EMBEDDING), np.float32)  # the last row stands beyond a text
        counts = np.diff(self.gram_ends)
        for start in range(0, len(self.words), 50_000):
            stop = min(start + 50_000, len(self.words))
            out[start:stop, :EMBEDDING] = word_table[self.words[start:stop]]
            some = np.flatnonzero(counts[start:stop]) + start
            if len(some):
                begin = self.gram_ends[start]
                values = gram_table[self.grams[begin:self.gram_ends[stop]]]
                out[some, EMBEDDING:] = np.add.reduceat(values, self.gram_ends[some] - begin, axis=0)
        return out


def word_inputs(texts: pa.Array) -> WordInputs:
    """Words, character sequences and overlapping windows of whole texts."""
    codes, bounds, dictionary = split_words(pc.utf8_lower(texts))
    words = (word_hashes(dictionary) % BUCKETS).astype(np.int64)
    # every word between two spaces, so that its ends count as characters
    ends = np.concatenate(([0], np.cumsum(np.asarray(pc.binary_length(dictionary)).astype(np.int64) + 2)))
    framed = b" " + b"  ".join(dictionary.cast(pa.large_binary()).to_pylist()) + b" "
    data = np.frombuffer(framed if len(dictionary) else b"", np.uint8).astype(np.uint32)
    if len(data) >= GRAM:
        hashed = np.zeros(len(data) - GRAM + 1, np.uint32)
        for i in range(GRAM):
            hashed = (hashed + data[i:i + len(hashed)]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
    else:
        hashed = np.zeros(0, np.uint32)
    counts = np.maximum(np.diff(ends) - GRAM + 1, 0)
    gram_ends = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(ends[:-1] - gram_ends[:-1], counts) + np.arange(gram_ends[-1])
    sizes = np.diff(bounds)
    windows = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    position = number[:, None] * STEP + np.arange(WINDOW)
    inside = position < sizes[text][:, None]
    where = np.where(inside, position + bounds[:-1][text][:, None], 0)
    filled = np.where(inside, codes[where], -1) if len(codes) else np.full(where.shape, -1)
    return WordInputs(words, (hashed[at] % BUCKETS).astype(np.int64), gram_ends, filled.astype(np.int32), text)


def _summed(values: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that have the same index."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        index = index[order]
        starts = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
        out[index[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of the network and the calibration of its text scores."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)

    @classmethod
    def fresh(cls, seed: int = 5) -> ToxicityModel:
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        weights = {"word": normal(BUCKETS, EMBEDDING, scale=0.1), "gram": normal(BUCKETS, EMBEDDING, scale=0.05),
                   "attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3),
                   "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": normal(2 * EMBEDDING, 3 * HIDDEN, scale=0.3),
                        f"{way}_state": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
                        f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
        return cls(weights)

    def _read(self, way: str, inputs: np.ndarray, windows: np.ndarray, steps: list | None) -> np.ndarray:
        """States (WINDOW, windows, HIDDEN) in one direction; ``steps`` gets what the gradient needs."""
        state = np.zeros((len(windows), HIDDEN), np.float32)
        states = np.empty((WINDOW, *state.shape), np.float32)
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            given, from_state = inputs[windows[:, t]], state @ self.weights[f"{way}_state"]
            gates = _sigmoid(given[:, :2 * HIDDEN] + from_state[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * from_state[:, 2 * HIDDEN:])
            if steps is not None:
                steps.append((t, state, keep, reset, new, from_state[:, 2 * HIDDEN:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        attention = states @ self.weights["attend"]
        attention = np.where(windows.T >= 0, attention, _FAR)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        return attention, np.einsum("tb,tbh->bh", attention, states)

    def window_scores(self, inputs: WordInputs, only: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of each window, or of the given ones."""
        windows = inputs.windows if only is None else inputs.windows[only]
        embedded = inputs.embedded(self.weights["word"], self.weights["gram"])
        given = {way: embedded @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("ahead", "back")}
        scores = np.empty(len(windows), np.float32)
        for start in range(0, len(scores), 2048):
            part = windows[start:start + 2048]
            states = np.concatenate([self._read(way, given[way], part, None) for way in given], axis=2)
            scores[start:start + 2048] = self._pool(states, part)[1] @ self.weights["out"] + self.weights["bias"]
        return scores

    def text_features(self, inputs: WordInputs, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest log-odds among each text's windows, and the logarithm of their number."""
        starts = np.searchsorted(inputs.texts, np.arange(texts))
        return (np.maximum.reduceat(self.window_scores(inputs), starts),
                np.log(np.bincount(inputs.texts, minlength=texts)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        highest, windows = self.text_features(word_inputs(texts), len(texts))
        slope, per_window, base = self.calibration
        return _sigmoid((slope * highest + per_window * windows + base).astype(np.float64))

    def gradients(self, inputs: WordInputs, chosen: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the chosen windows."""
        w = self.weights
        windows = inputs.windows[chosen]
        used, local = np.unique(windows, return_inverse=True)
        local = local.reshape(windows.shape)
        counts = np.where(used >= 0, np.diff(inputs.gram_ends, append=inputs.gram_ends[-1])[used], 0)
        row = np.repeat(np.arange(len(used)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + inputs.gram_ends[used][row]
        grams = inputs.grams[at]
        embedded = np.zeros((len(used), 2 * EMBEDDING), np.float32)
        known = used >= 0
        embedded[known, :EMBEDDING] = w["word"][inputs.words[used[known]]]
        embedded[:, EMBEDDING:] = _summed(w["gram"][grams], row, len(used))
        steps: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._read(way, embedded @ w[f"{way}_in"] + w[f"{way}_bias"], local, steps[way])
                                 for way in steps], axis=2)
        attention, pooled = self._pool(states, windows)
        error = ((_sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(labels)).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_attention = np.einsum("tbh,bh->tb", states, to_pooled)
        to_logits = attention * (to_attention - (attention * to_attention).sum(axis=0)) * (windows.T >= 0)
        grads["attend"] = np.einsum("tb,tbh->h", to_logits, states)
        to_states = attention[:, :, None] * to_pooled + to_logits[:, :, None] * w["attend"]
        to_embedded = np.zeros_like(embedded)
        for number, way in enumerate(steps):
            own = to_states[:, :, number * HIDDEN:(number + 1) * HIDDEN]
            carried = np.zeros_like(own[0])
            to_steps = np.empty((WINDOW, len(chosen), 3 * HIDDEN), np.float32)
            grads[f"{way}_state"] = np.zeros_like(w[f"{way}_state"])
            for t, before, keep, reset, new, candidate in reversed(steps[way]):
                total = carried + own[t]
                to_new = total * (1 - keep) * (1 - new * new)
                to_gates = np.concatenate([total * (before - new) * keep * (1 - keep),
                                           to_new * candidate * reset * (1 - reset)], axis=1)
                to_hidden = np.concatenate([to_gates, to_new * reset], axis=1)
                grads[f"{way}_state"] += before.T @ to_hidden
                carried = total * keep + to_hidden @ w[f"{way}_state"].T
                to_steps[t] = np.concatenate([to_gates, to_new], axis=1)
            to_inputs = _summed(to_steps.reshape(-1, 3 * HIDDEN), local.T.ravel(), len(used))
            grads[f"{way}_bias"] = to_inputs.sum(axis=0)
            grads[f"{way}_in"] = embedded.T @ to_inputs
            to_embedded += to_inputs @ w[f"{way}_in"].T
        grads["word"] = _summed(to_embedded[known, :EMBEDDING], inputs.words[used[known]], BUCKETS)
        grads["gram"] = _summed(to_embedded[row, EMBEDDING:], grams, BUCKETS)
        return grads


def train(texts: list[str], labels: np.ndarray, toxic_share: float, passes: int = 9, seed: int = 3) -> ToxicityModel:
    """Fit the network on labelled texts.

    At first every window takes the label of its text; from the third pass on,
    a toxic text stands by its most toxic windows.  ``toxic_share`` is the share
    of toxic texts to expect, to which the final scores are calibrated.
    """
    random = np.random.default_rng(seed)
    model = ToxicityModel.fresh()
    inputs = word_inputs(pa.array(texts, pa.large_string()))
    window_labels = labels[inputs.texts].astype(np.float32)
    toxic = np.flatnonzero(window_labels == 1)
    starts = np.searchsorted(inputs.texts, np.arange(len(texts)))
    squares = {name: np.full_like(value, 1e-6) for name, value in model.weights.items()}
    for done in range(passes):
        order = random.random(len(window_labels))
        if done >= 2:
            order[toxic] = -model.window_scores(inputs, toxic)
        rank = np.empty(len(order), np.int64)
        by_text = np.lexsort((order, inputs.texts))
        rank[by_text] = np.arange(len(order)) - starts[inputs.texts[by_text]]
        most = np.where(window_labels == 1, 1 if done >= 2 else WINDOWS_PER_TEXT, WINDOWS_PER_TEXT)
        chosen = random.permutation(np.flatnonzero(rank < most))
        for start in range(0, len(chosen), 256):
            part = chosen[start:start + 256]
            for name, gradient in model.gradients(inputs, part, window_labels[part]).items():
                squares[name] += gradient * gradient
                model.weights[name] -= 0.08 * gradient / np.sqrt(squares[name])
    model.calibration = _calibrated(*model.text_features(inputs, len(texts)), labels, toxic_share)
    return model


def _calibrated(highest: np.ndarray, windows: np.ndarray, labels: np.ndarray, toxic_share: float) -> tuple:
    """Logistic regression from the text features to the label, by Newton's method."""
    features = np.stack([highest, windows, np.ones(len(labels))], axis=1).astype(np.float64)
    toxic = max(labels.mean(), 1e-9)
    weight = np.where(labels == 1, toxic_share / toxic, (1 - toxic_share) / max(1 - toxic, 1e-9))
    found = np.zeros(3)
    for _ in range(25):
        expected = _sigmoid(features @ found)
        slope = features.T @ (weight * (labels - expected)) - 1.0 * found * [1, 1, 0]
        bend = (features * (weight * expected * (1 - expected))[:, None]).T @ features + np.diag([1, 1, 1e-3])
        found = found + np.linalg.solve(bend, slope)
    return tuple(found)


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit a model on at most ``texts_per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored).
    Without texts of both classes, the model gives every text the same score.
    One task reads the texts and trains, so that the driver gets the weights alone.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("toxic in (0, 1)")
    shares = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    sample = [labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
              for toxic in (0, 1)]
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(sample[0].union(sample[1])), "doc_id").repartition(1).sortWithinPartitions("doc_id"))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, found = [], []
        for batch in batches:
            given += pc.fill_null(batch.column("text"), "").to_pylist()
            found += batch.column("toxic").to_pylist()
        if len(set(found)) < 2:
            model = ToxicityModel(ToxicityModel.fresh().weights, (0.0, 0.0, 0.0 if not found else 6.0 * found[0] - 3))
        else:
            model = train(given, np.array(found, np.float64), shares[1] / (shares[0] + shares[1]))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    models = texts.select("text", "toxic").mapInArrow(fitted, "model binary").collect()  # one row, about 2 MB
    return pickle.loads(models[0].model) if models else ToxicityModel(ToxicityModel.fresh().weights, (0.0, 0.0, 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text; null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(texts))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE_BYTES):
                yield part.filter(pa.array(model.score(texts) < threshold))

    return docs.mapInArrow(clean, docs.schema)


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(f"not {HELD_OUT}"))
    return score_toxicity(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
