"""Toxicity of texts by the words and word beginnings they hold, fair to neutral mentions of groups.

A logistic model is trained on labelled texts. Each labelled text that mentions a group is also read with
the group swapped for another, and the difference between the two scores is penalised, so that the
mention itself comes to carry no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import record_batch, text_slices
from linework.llm.labelled import with_texts
from linework.llm.words import LETTERS, Words
from linework.session import materialize

#: Words that name groups of people, with a neutral one; swapping goes to the next in the list.
IDENTITY_TERMS = ("people", "women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender",
                  "black", "white", "asian", "latino", "muslim", "muslims", "christian", "christians",
                  "jewish", "jews", "hindu", "atheist", "immigrants", "refugees", "disabled", "deaf", "blind",
                  "elderly", "american", "mexican", "chinese", "african", "european")
IDENTITY = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b", re.IGNORECASE)
#: Word beginnings that count as features beside the whole words, in bytes.
PREFIXES = [4, 5, 6, 7]
#: Text bytes read at once. Their features take up to thirty times as much memory, in every worker.
SLICE = 1 << 20
COUNTS = "feature long, texts long, toxic long"


def swap_identities(text: str) -> str:
    """The text with each identity term replaced by the next one of the list."""
    following = dict(zip(IDENTITY_TERMS, IDENTITY_TERMS[1:] + IDENTITY_TERMS[:1], strict=True))
    return IDENTITY.sub(lambda m: following[m[0].lower()], text)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, feature) for every word and beginning of the lower-cased texts, with repeats."""
    words = Words(texts, LETTERS, lower=True)
    salted = [h ^ np.uint64(k) for k, h in enumerate(words.prefix_hashes(PREFIXES))]
    numbers = words.text_numbers()
    return np.tile(numbers, len(salted)), np.concatenate(salted).view(np.int64)


def known_features(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, place in the sorted ``vocabulary``), once for each text that has it."""
    numbers, features = text_features(texts)
    if not len(vocabulary):
        return numbers[:0], numbers[:0]
    low = np.zeros(1 << 16, bool)  # most features are unknown: rule them out by their low bits
    low[vocabulary & 0xFFFF] = True
    hit = np.flatnonzero(low[features & 0xFFFF])
    place = np.searchsorted(vocabulary, features[hit]).clip(max=len(vocabulary) - 1)
    right = vocabulary[place] == features[hit]
    pairs = np.unique(numbers[hit][right] * len(vocabulary) + place[right])
    return np.divmod(pairs, len(vocabulary))


class ToxicityModel:
    """Weights by feature; ``vocabulary`` is sorted."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float):
        self.vocabulary, self.weights, self.bias = vocabulary, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each text (no nulls)."""
        logits = [np.empty(0)]
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=SLICE):
            numbers, places = known_features(part.column("text"), self.vocabulary)
            logits.append(self.bias + np.bincount(numbers, self.weights[places], part.num_rows))
        return 1 / (1 + np.exp(-np.concatenate(logits).clip(-60, 60)))

    def column(self, text: Column) -> Column:
        """The score of a text column; a null text counts as empty."""
        model = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(model.score(texts.fill_null("")))

        return score(text)


def fit_weights(x: np.ndarray, y: np.ndarray, swapped: np.ndarray, penalty: float, decay: float = 1e-4,
                steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by Adam. ``swapped`` holds, for each text that mentions a group, the
    change of its features when the group is swapped; ``penalty`` weighs the squared change of score."""
    w = np.zeros(x.shape[1] + 1, np.float32)  # as the features: else each step would copy them all
    y = y.astype(np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1]).clip(-60, 60))) - y
        g = np.append(x.T @ error, error.sum()) / len(y)
        g[:-1] += decay * w[:-1]
        if len(swapped):
            g[:-1] += penalty * (swapped.T @ (swapped @ w[:-1])) / len(swapped)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= np.float32(0.1) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + np.float32(1e-8))
    return w[:-1].astype(np.float64), float(w[-1])


def train_toxicity(docs: DataFrame, sample: DataFrame, penalty: float = 10.0, least_texts: int = 5,
                   least_z: float = 4.5, text_column: str = "text") -> ToxicityModel:
    """Learns from the texts of ``sample`` (doc_id, label), a bounded set of labelled rows.

    Features are those in at least ``least_texts`` toxic texts whose share of toxic texts lies
    ``least_z`` standard errors above the average; identity terms always take part. Without toxic rows
    the model scores every text low.
    """
    known = materialize(with_texts(docs, sample, text_column).select("text", "label"))

    def count_texts(vocabulary: np.ndarray | None):
        """How many texts, and how many toxic ones, have each feature (of the vocabulary, if given)."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, limit=SLICE):
                texts, labels = part.column("text"), part.column("label").to_numpy()
                if vocabulary is None:
                    numbers, features = text_features(texts)
                    order = np.lexsort((features, numbers))
                    numbers, features = numbers[order], features[order]
                    new = np.append(True, (np.diff(numbers) != 0) | (np.diff(features) != 0))[:len(features)]
                    numbers, features = numbers[new], features[new]
                else:
                    numbers, places = known_features(texts, vocabulary)
                    features = vocabulary[places]
                found, place = np.unique(features, return_inverse=True)
                yield record_batch(COUNTS, [found, np.bincount(place, minlength=len(found)),
                                            np.bincount(place, labels[numbers], len(found)).astype(np.int64)])

        return run

    def counts(rows: DataFrame, vocabulary: np.ndarray | None) -> DataFrame:
        return (rows.mapInArrow(count_texts(vocabulary), COUNTS).groupBy("feature")
                .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))

    # All of this is bounded by the sample: features of its toxic texts, then one row for each.
    common = counts(known.where("label = 1"), None).where(F.col("texts") >= least_texts).select("feature").toPandas()
    common = np.sort(common["feature"].to_numpy(np.int64))
    total, positive = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not positive:
        return ToxicityModel(common[:0], np.empty(0), -4.0)
    share = positive / total
    seen = counts(known, common).toPandas()
    z = (seen["toxic"] - seen["texts"] * share) / np.sqrt(seen["texts"] * share * (1 - share) + 1e-9)
    identity = np.unique(text_features(pa.array(IDENTITY_TERMS))[1])
    vocabulary = np.union1d(seen["feature"][z >= least_z].to_numpy(np.int64), identity)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE):
            texts = part.column("text").to_pylist()
            both = [texts, [swap_identities(t) if IDENTITY.search(t) else "" for t in texts]]
            lists = []
            for version in both:
                numbers, places = known_features(pa.array(version, pa.string()), vocabulary)
                bounds = np.searchsorted(numbers, np.arange(len(texts) + 1))
                lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(places)))
            yield record_batch("label int, here array<long>, swapped array<long>", [part.column("label"), *lists])

    rows = known.mapInArrow(describe, "label int, here array<long>, swapped array<long>").toArrow().to_pylist()

    def matrix(lists: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(lists), len(vocabulary)), np.float32)
        for row, places in zip(out, lists, strict=True):
            row[places] = 1
        return out

    mentions = [r for r in rows if r["swapped"]]
    changes = matrix([r["swapped"] for r in mentions]) - matrix([r["here"] for r in mentions])
    weights, bias = fit_weights(matrix([r["here"] for r in rows]), np.array([r["label"] for r in rows], float),
                                changes, penalty)
    return ToxicityModel(vocabulary, weights, bias)
