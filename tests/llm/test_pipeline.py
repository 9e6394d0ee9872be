"""What each stage of the pipeline keeps and drops, on documents made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linework.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i} of the story" for i in range(300))
KEY = "4f0c2a9b7d1e8f3a6b5c4d2e1f0a9b8c7d6e5f4a"  # a made-up credential


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: LONG, 2: LONG.replace(" ", "  "), 3: f"{LONG} end", 4: "quite another text about a garden", 5: None, 6: "",
             7: f"set api_key = {KEY} before the start", 8: "the last commit was fine"}
    return spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in texts.items()], SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages_have_their_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "simhash_near_dedup", "secret_scan", "packing"]


def test_copies_go_and_one_of_each_group_stays(spark, docs):
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert ids(exact) == [1, 3, 4, 5, 7, 8] and exact.columns == docs.columns
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert ids(near) == [1, 4, 5, 7, 8] and near.columns == docs.columns


def test_secrets_leave_the_text_and_documents_stay(spark, docs):
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    texts = {r["doc_id"]: r for r in clean.collect()}
    assert sorted(texts) == ids(docs) and clean.columns == docs.columns
    assert KEY not in texts[7]["text"] and texts[7]["n_chars"] == len(texts[7]["text"])
    assert texts[7]["text"].startswith("set api_key = ") and texts[7]["text"].endswith(" before the start")
    assert all(texts[i]["text"] == r["text"] for i, r in ((r["doc_id"], r) for r in docs.collect()) if i != 7)


def test_most_toxic_documents_go_and_nearly_all_others_stay(spark, sf001):
    """The small tables have few labelled rows to learn from."""
    table = read_table(spark, sf001, "documents")
    kept = corpus_pipeline.drop_toxic(spark, table, sf001).select("doc_id", F.lit(1).alias("kept"))
    labelled = read_table(spark, sf001, "labels").where("toxic is not null").join(kept, "doc_id", "left")
    share = {r["toxic"]: r["share"] for r in labelled.groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[0] > 0.95 and share[1] < 0.5


def test_every_document_is_packed(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert sorted({r["doc_id"] for r in packed.collect()}) == ids(docs)
