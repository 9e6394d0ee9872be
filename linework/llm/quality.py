"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. The vector of a word is the sum of the index vectors
of its neighbours over the whole corpus, counted in a fixed number of hash buckets, so the table has the
same size for any corpus. A document is the pooled vectors of its words; a two-layer network scores it,
and a temperature fitted on rows kept from training makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import id_and_text, record_batch, text_slices
from linework.llm.labelled import with_texts
from linework.llm.words import PRINTED, Words, mixed

BUCKETS, DIMENSIONS, NONZERO = 8192, 32, 2
#: Word vectors take 128 bytes a word, so slices are smaller than elsewhere.
SLICE = 2 << 20


def word_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word: of the word itself, and of its last bytes and capitals, which also
    rare words share with others."""
    last = words.starts + words.sizes - 1
    ending = words.data[last].astype(np.uint64)
    for back in (1, 2):
        ending = ending << np.uint64(8) | words.data[np.maximum(last - back, words.starts)]
    first, second = words.data[words.starts], words.data[np.minimum(words.starts + 1, last)]
    capital = ((first >= 65) & (first <= 90)).astype(np.uint64) + ((second >= 65) & (second <= 90)) * np.uint64(2)
    own = mixed(words.prefix_hashes([])[-1]) % np.uint64(BUCKETS // 2)
    return (own.astype(np.int64),
            (mixed(ending << np.uint64(2) | capital) % np.uint64(BUCKETS // 2)).astype(np.int64) + BUCKETS // 2)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the few entries that are not zero in each bucket's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), random.choice([-1, 1], (BUCKETS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each bucket from all words of all ``docs`` (doc_id, text), scaled to length one."""
    schema = "bucket int, " + ", ".join(f"d{i} long" for i in range(DIMENSIONS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for part in text_slices(batches, limit=SLICE):
            words = Words(part.column("text"), PRINTED, lower=False)
            text = words.text_numbers()
            same = text[1:] == text[:-1]
            buckets = word_buckets(words)
            for mine in buckets:
                for here, there in ((slice(None, -1), slice(1, None)), (slice(1, None), slice(None, -1))):
                    near = buckets[1][there][same]
                    for k in range(NONZERO):
                        sums += np.bincount(mine[here][same] * DIMENSIONS + places[near, k], signs[near, k], len(sums))
        table = np.rint(sums).astype(np.int64).reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield record_batch(schema, [used, *table[used].T])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    summed = docs.mapInArrow(run, schema).groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names])
    found = summed.toPandas()  # at most one row per bucket
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[found["bucket"].to_numpy(np.int64)] = found[names].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean of its words' vectors, the mean product of neighbouring ones (high where words
    repeat) and the logarithm of the number of words."""
    words = Words(texts, PRINTED, lower=False)
    counts = np.diff(words.firsts)
    own, ending = word_buckets(words)
    each = np.concatenate([vectors[own] + vectors[ending], np.zeros((1, DIMENSIONS), np.float32)])
    product = each.copy()
    product[:-1] *= each[1:]
    product[words.firsts[1:][counts > 0] - 1] = 0  # the last word has no next one
    filled = counts > 0
    out = np.zeros((len(counts), 2 * DIMENSIONS + 1), np.float32)
    if filled.any():
        starts = words.firsts[:-1][filled]
        for k, table in enumerate((each, product)):
            sums = np.add.reduceat(table[:-1], starts, axis=0, dtype=np.float64)
            out[filled, k * DIMENSIONS:(k + 1) * DIMENSIONS] = sums / counts[filled, None]
    out[:, -1] = np.log1p(counts) / 10
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class Network:
    """Standardised inputs, one hidden layer of tanh units, one output and its temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400, rate: float = 0.02,
                decay: float = 1e-4) -> Network:
    """Trains by Adam on four fifths of the rows and fits the temperature on the rest."""
    random = np.random.default_rng(11)
    mean, scale = x.mean(0), x.std(0) + 1e-4
    weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    net = Network(mean, scale, weights)
    kept = random.random(len(x)) < 0.2
    z, t = (x[~kept] - mean) / scale, y[~kept]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(z @ weights[0] + weights[1])
        error = (sigmoid(h @ weights[2] + weights[3]) - t) / max(1, len(t))
        back = np.outer(error, weights[2]) * (1 - h * h)
        for k, g in enumerate((z.T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
            g = g + decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if kept.any():
        logits, truth = net.logits(x[kept]), y[kept]
        loss = lambda t: np.mean(np.logaddexp(0, np.where(truth > 0, -logits, logits) / t))
        net.temperature = float(min(np.geomspace(0.3, 10, 80), key=loss))
    return net


def score_quality(docs: DataFrame, sample: DataFrame, text_column: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) of each row of ``docs``.

    ``sample`` (doc_id, label) is the bounded set of rows to learn from. Word vectors come from all texts.
    A null text counts as empty; empty texts get the network's score for no words; a null doc_id stays
    null. Without labelled rows every score is 0.5.
    """
    texts = id_and_text(docs, text_column=text_column)
    vectors = word_vectors(texts)
    features = [f"x{i}" for i in range(2 * DIMENSIONS + 1)]
    schema = "label int, " + ", ".join(f"{n} double" for n in features)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE):
            yield record_batch(schema, [part.column("label"), *pooled(part.column("text"), vectors).T])

    known = with_texts(docs, sample, text_column).drop("doc_id").mapInArrow(describe, schema).toPandas()
    net = fit_network(known[features].to_numpy(), known["label"].to_numpy(float)) if len(known) else None

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE):
            x = pooled(part.column("text"), vectors)
            yield record_batch("doc_id long, score double",
                               [part.column("doc_id"), net.probability(x) if net else np.full(len(x), 0.5)])

    return texts.mapInArrow(score, "doc_id long, score double")
