"""Exact quantiles per group without gathering a group's values in one task.

Each group's value range is cut into equal-width buckets and counted (a map-side combined
aggregation). The bucket holding each wanted rank becomes the next, narrower interval. Once an
interval holds few values, or a single distinct value, its distinct values are counted and
ranked directly. Every step is an aggregation or a join with a small table of intervals (one
row per group and rank), so a group holding a third of all rows still spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.session import materialize


def _locate(intervals: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Join wanted ranks to per-interval counts ordered by ``pos``; keep the row holding each rank."""
    before = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("c").over(before), F.lit(0)))
    joined = intervals.join(cum, keys)
    start = F.col("below") + F.col("_before")
    return joined.where((start <= F.col("k")) & (F.col("k") < start + F.col("c"))).withColumn("_start", start)


def exact_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float],
                    names: Sequence[str], buckets: int = 16384, small: int = 16384,
                    max_rounds: int = 16) -> DataFrame:
    """Per group: ``n`` and one column per name, the quantile at each probability.

    A quantile is interpolated linearly between the values at 0-based sorted positions
    ``floor(p*(n-1))`` and the next one. Nulls are ignored.

    Each round divides an interval into ``buckets`` parts, so a group of N values needs about
    log(N / small) / log(buckets) rounds: two for ten billion values with the defaults. Every
    round and the final step handle at most ``buckets`` or ``small`` rows per interval.
    """
    vals = materialize(
        values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    )
    stats = vals.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    wanted = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("n") - 1)
        r0 = F.floor(h).cast("bigint")
        wanted += [r0, F.least(r0 + 1, F.col("n") - 1)]
    state = stats.select(
        "g", F.explode(F.array_distinct(F.array(*wanted))).alias("k"),
        F.col("lo").alias("a"), F.col("hi").alias("b"), F.lit(0).cast("bigint").alias("below"),
        F.col("n").alias("cnt"),
    )
    is_open = (F.col("cnt") > small) & (F.col("a") < F.col("b"))
    state = materialize(state)
    for _ in range(max_rounds):
        open_ = state.where(is_open)
        if open_.isEmpty():
            break
        intervals = open_.select("g", "a", "b").distinct()
        inside = vals.join(sized_broadcast(intervals), "g").where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
        pos = F.least(
            F.floor((F.col("v") - F.col("a")) / (F.col("b") - F.col("a")) * buckets).cast("int"), F.lit(buckets - 1)
        )
        hist = inside.groupBy("g", "a", "b", pos.alias("pos")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("vmin"), F.max("v").alias("vmax")
        )
        found = _locate(open_, hist, ["g", "a", "b"]).select(
            "g", "k", F.col("vmin").alias("a"), F.col("vmax").alias("b"),
            F.col("_start").alias("below"), F.col("c").alias("cnt"),
        )
        state = materialize(state.where(~is_open).unionByName(found))
    # Resolve: count the distinct values of each final interval and take the rank's value.
    intervals = state.select("g", "a", "b").distinct()
    inside = vals.join(sized_broadcast(intervals), "g").where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
    distinct_counts = inside.groupBy("g", "a", "b", F.col("v").alias("pos")).agg(F.count(F.lit(1)).alias("c"))
    picked = _locate(state, distinct_counts, ["g", "a", "b"]).select("g", "k", F.col("pos").alias("v"))
    by_rank = picked.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("_at"))
    out = stats.join(by_rank, "g")
    cols = []
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (F.col("n") - 1)
        r0 = F.floor(h).cast("bigint")
        r1 = F.least(r0 + 1, F.col("n") - 1)
        v0, v1 = F.element_at("_at", r0), F.element_at("_at", r1)
        cols.append((v0 + (h - r0) * (v1 - v0)).alias(name))
    return out.select(F.col("g").alias(group), "n", *cols)
