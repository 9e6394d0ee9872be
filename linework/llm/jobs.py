"""The training-data jobs as functions of (spark, data_dir).

``data_dir`` holds ``documents.parquet`` (doc_id, text, ...), ``labels.parquet`` (doc_id, quality, toxic),
``pages.parquet`` (page_id, url, html), ``embeddings.parquet`` (vec_id, embedding) and ``benchmark.parquet``
(item_id, text). Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR on the
driver and travel with the tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (byte_bpe, decontamination, exact_dedup, main_text, packing, quality, secret_scan, simhash,
                          token_counts, toxicity, vector_search)
from linework.llm.labelled import id_remainder, training_sample
from linework.sources.tables import read_table

#: Labelled rows that the classifiers learn from, at most.
TRAINING_ROWS = 12_000
#: From this score on a text counts as labelled 1.
THRESHOLD = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def scored(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    sample = training_sample(read_table(spark, data_dir, "labels"), "quality", ~held_out, TRAINING_ROWS)
    return scored(quality.score_quality(read_table(spark, data_dir, "documents"), sample), held_out)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from labelled documents, without the quarter of the ids that is held out."""
    allowed = id_remainder(F.col("doc_id"), 4) != 2
    return toxicity.train_toxicity(docs, training_sample(labels, "toxic", allowed, TRAINING_ROWS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return scored(docs.select("doc_id", model.column(F.col("text")).alias("score")), id_remainder(F.col("doc_id"), 4) == 2)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors, F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for secrets in all documents, each with its score and verdict."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of exact copies of every document, and which one stays."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes decoded from them, as digests."""
    return byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"),
                                      tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items they come from."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"))
