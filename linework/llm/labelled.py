"""Labelled rows for training: a bounded sample that is the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def training_sample(labels: DataFrame, label: str, allowed: Column, rows: int) -> DataFrame:
    """Up to ``rows`` (doc_id, label) of ``labels`` that are ``allowed``, chosen by the hash of their id.

    Rows without an id or label are left out; an id with several labels counts as labelled 1 if any is.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
            .groupBy("doc_id").agg(F.max(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def with_texts(docs: DataFrame, sample: DataFrame, text_column: str = "text") -> DataFrame:
    """doc_id, text and label of the sampled rows; the sample is bounded, so it is broadcast."""
    texts = docs.select("doc_id", F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id")
