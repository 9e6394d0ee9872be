"""Iterative sigma clipping per group, one aggregation pass per round.

Each round keeps the values of the current set within ``k`` population standard deviations of
its mean. The kept set of every round is the set of values between its own smallest and
largest member, so a round's state per group is a few numbers: the previous set's bounds, mean
and standard deviation. A pass over the values computes the next set's count, mean, spread and
bounds for all groups at once; the small per-group state is broadcast into that pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.session import materialize


def _stats(vals: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("sd"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ]


def sigma_clip(values: DataFrame, group: str, value: str, k: float = 3.0, max_rounds: int = 20) -> DataFrame:
    """Per group: mean and sd of the final set, kept, dropped and rounds run."""
    vals = materialize(
        values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    )
    start = vals.groupBy("g").agg(*_stats(vals))
    state = start.select(
        "g", "n", "mean", "sd", "lo", "hi", F.col("n").alias("total"), F.lit(0).alias("rounds"),
        F.lit(False).alias("done"),
    )
    for _ in range(max_rounds):
        state = materialize(state)
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        prev = active.select("g", F.col("mean").alias("m0"), F.col("sd").alias("s0"),
                             F.col("lo").alias("lo0"), F.col("hi").alias("hi0"), F.col("n").alias("n0"),
                             "total", "rounds")
        kept = vals.join(sized_broadcast(prev.select("g", "m0", "s0", "lo0", "hi0")), "g").where(
            (F.col("v") >= F.col("lo0")) & (F.col("v") <= F.col("hi0"))
            & (F.abs(F.col("v") - F.col("m0")) <= F.lit(k) * F.col("s0"))
        )
        nxt = kept.groupBy("g").agg(*_stats(kept))
        stepped = prev.join(nxt, "g", "left").select(
            "g",
            F.coalesce("n", F.lit(0)).alias("n"),
            "mean",
            "sd",
            "lo",
            "hi",
            "total",
            (F.col("rounds") + 1).alias("rounds"),
            (F.coalesce("n", F.lit(0)) == F.col("n0")).alias("done"),
        )
        state = state.where(F.col("done")).unionByName(stepped)
    state = materialize(state)
    return state.select(
        F.col("g").alias(group),
        "mean",
        "sd",
        F.col("n").cast("bigint").alias("kept"),
        (F.col("total") - F.col("n")).cast("bigint").alias("dropped"),
        F.col("rounds").cast("int").alias("rounds"),
    )
