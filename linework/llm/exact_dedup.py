"""Exact duplicates by the digest of the white-space-normalised text, safe for very large groups.

A frequent-items sketch (a Misra-Gries summary, which never misses an item above its error bound) names
the digests that may hold a large share of the rows. Their exact winners are few, so they are broadcast
and their rows are settled where they lie; only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.batches import whole_text
from linework.session import materialize

#: White space runs other than one single space; matching only these leaves most text untouched.
UNEVEN_SPACE = r"[\t-\r][\t-\r ]*| [\t-\r ]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text in UTF-8 with each white-space run made one space."""
    return F.sha2(F.regexp_replace(text, UNEVEN_SPACE, " "), 256)


def mark_duplicates(docs: DataFrame, frequent: int = 256, tracked: int = 8192,
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal text the one with the smallest doc_id is kept (a null doc_id comes last); of a
    row stored twice under one doc_id exactly one copy is kept. Null texts count as empty and equal each
    other. ``frequent`` bounds the digests settled by broadcast, ``tracked`` the sketch; neither changes
    the result.
    """
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(whole_text(text_column)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top"))
    heavy = top.select(F.explode("top").alias("top")).select(F.col("top.item").alias("text_sha256"))
    # At most ``frequent`` rows on both broadcasts.
    winners = materialize(
        rows.join(F.broadcast(heavy), "text_sha256", "left_semi").groupBy("text_sha256")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    shuffled = (
        rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .select("*", F.min(order).over(group).alias("first"), F.count("*").over(group).alias("group_size")))
    return settled.unionByName(shuffled).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_marked(docs: DataFrame, marks: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose ``marks`` (doc_id, kept) say they go; columns stay as they are.

    A row stored several times under one doc_id, of which one copy is kept, comes out once. The marks are
    hashed, so the texts are shuffled at most once and never sorted.
    """
    by_id = marks.groupBy(F.col("doc_id").alias("marked_id")).agg(
        F.max("kept").alias("any_kept"), F.count("*").alias("copies"))
    by_id = materialize(by_id.where("not any_kept or copies > 1"))
    gone = by_id.where("not any_kept").hint("shuffle_hash")
    repeated = by_id.where("any_kept")
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["marked_id"]), "left_anti")
    if repeated.isEmpty():
        return left
    again = repeated.hint("shuffle_hash")
    same = left["doc_id"].eqNullSafe(again["marked_id"])
    return left.join(again, same, "left_anti").unionByName(
        left.join(again, same, "left_semi").dropDuplicates(["doc_id", text_column]))
