"""Devices whose readings move together: sensors that may measure the same thing twice."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.lookup import join_broadcast_inner
from linework.operators.records import current_types, reading_records
from linework.plans.devices import DEVICE_SQL_PREFIX
from linework.session import materialize

#: Moves that differ by no more than this are all equal and correlate with nothing.
EQUAL = 1e-9
#: Below this variance (of moves scaled to variance 1) a pair is computed again from its centred moves.
CLEAR = 1e-4
STRIP = 256

# The most similar device of the same type per device, from every pair.
DEVICE_TWINS_SQL = DEVICE_SQL_PREFIX + """
, daily AS (SELECT did, day, AVG(value) AS v FROM rd WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY did, day)
, moves AS (
  SELECT a.did, g.type, a.day, a.v - b.v AS m
  FROM daily a JOIN daily b ON a.did = b.did AND a.day = b.day + 1 JOIN reg g ON g.id = a.did
), pairs AS (
  SELECT a.did, a.type, b.did AS twin, COUNT(*) AS common_days, corr(a.m, b.m) AS likeness
  FROM moves a JOIN moves b ON a.type = b.type AND a.day = b.day AND a.did <> b.did
  GROUP BY 1, 2, 3
  HAVING COUNT(*) >= 20 AND MAX(a.m) - MIN(a.m) > 1e-9 AND MAX(b.m) - MIN(b.m) > 1e-9
)
SELECT did, type, twin, common_days, likeness FROM pairs
QUALIFY ROW_NUMBER() OVER (PARTITION BY did ORDER BY round(likeness, 9) DESC, twin) = 1
"""


def daily_moves(reading_lines: DataFrame) -> DataFrame:
    """did, day, move: a day's mean valid value minus the mean of the calendar day before, where both exist."""
    valid = reading_records(reading_lines, keep=(), with_day=True).where("day IS NOT NULL AND value IS NOT NULL")
    daily = valid.groupBy("did", "day").agg(F.avg("value").alias("mean"))
    before = Window.partitionBy("did").orderBy("day")  # one row per day
    moves = daily.select("did", "day", (F.col("mean") - F.lag("mean").over(before)).alias("move"),
                         (F.lag("day").over(before) == F.date_sub("day", 1)).alias("next_day"))
    return moves.where(F.col("next_day") & (F.abs("move") < float("inf"))).drop("next_day")


def pair_likeness(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of ``a`` with every row of ``b`` over the columns that both have, and how many
    those are. Missing values are NaN; pairs that cannot be compared get -inf."""

    def scaled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spread = np.nanstd(x, axis=1, keepdims=True)
        z = (x - np.nanmean(x, axis=1, keepdims=True)) / spread
        return np.nan_to_num(z), (~np.isnan(x)).astype(float), np.maximum(CLEAR, (10 * EQUAL / spread[:, 0])**2)

    (x, in_x, least_x), (y, in_y, least_y) = scaled(a), scaled(b)
    days = in_x @ in_y.T
    n = np.maximum(days, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    var_x, var_y = x**2 @ in_y.T / n - (sum_x / n)**2, in_x @ (y**2).T / n - (sum_y / n)**2
    clear = (var_x > least_x[:, None]) & (var_y > least_y)
    with np.errstate(invalid="ignore", divide="ignore"):
        likeness = (x @ y.T / n - sum_x * sum_y / n**2) / np.sqrt(var_x * var_y)
    likeness[(days < min_days) | ~clear] = -np.inf
    for i in np.flatnonzero(((days >= min_days) & ~clear).any(axis=1)):
        others = np.flatnonzero((days[i] >= min_days) & ~clear[i])
        common = ~np.isnan(a[i]) & ~np.isnan(b[others])
        mine, theirs = np.where(common, a[i], np.nan), np.where(common, b[others], np.nan)
        vary = (np.nanmax(mine, 1) - np.nanmin(mine, 1) > EQUAL) & (np.nanmax(theirs, 1) - np.nanmin(theirs, 1) > EQUAL)
        mine, theirs = (v[vary] - np.nanmean(v[vary], axis=1, keepdims=True) for v in (mine, theirs))
        size = np.sqrt(np.nansum(mine**2, axis=1)) * np.sqrt(np.nansum(theirs**2, axis=1))
        likeness[i, others[vary]] = np.nansum(mine * theirs, axis=1) / size
    return np.clip(likeness, -np.inf, 1).round(12), days.astype(np.int64)


def device_twins(device_lines: DataFrame, reading_lines: DataFrame, min_days: int = 20, block: int = 2048) -> DataFrame:
    """Per registered device, the device of its type whose daily moves correlate most with its own.

    Returns did, type, twin, common_days and likeness (Pearson correlation over the days on which both moved); ties go
    to the smaller twin. Devices without another one to compare, over at least ``min_days`` common days with moves that
    are not all equal, have no row.

    Readings come down to one row per device first. Devices of a type are then dealt into blocks of about ``block``, and
    each task compares two blocks by matrix products and keeps one best partner per device. Correlations over the days
    that two devices happen to share follow no metric, so no index could skip pairs without losing twins.
    """
    series = daily_moves(reading_lines).groupBy("did").agg(
        F.collect_list(F.struct("day", "move")).alias("moves"), F.max("move").alias("most"), F.min("move").alias("least"))
    series = series.where((F.size("moves") >= min_days) & (F.col("most") - F.col("least") > EQUAL))
    types = materialize(current_types(device_lines).withColumnRenamed("id", "did"))
    series = materialize(join_broadcast_inner(series, types, "did").select(
        "did", "type", F.transform("moves.day", F.unix_date).alias("days"), F.col("moves.move").alias("moves")))
    blocks = series.groupBy("type").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = join_broadcast_inner(series, materialize(blocks), "type").withColumn(
        "block", F.pmod(F.xxhash64("did"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "type", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "did", "days", "moves")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("did", ignore_index=True)
        days = np.concatenate(rows["days"].to_list())
        calendar = np.unique(days)
        moves = np.full((len(rows), len(calendar)), np.nan)
        moves[np.repeat(np.arange(len(rows)), rows["days"].map(len)), np.searchsorted(calendar, days)] = np.concatenate(
            rows["moves"].to_list())
        dids, mine = rows["did"].to_numpy(), (rows["block"] == rows["low"]).to_numpy()
        right = np.flatnonzero(rows["block"] == rows["high"])
        found = []

        def keep(own: np.ndarray, others: np.ndarray, likeness: np.ndarray, common: np.ndarray) -> None:
            best, row = likeness.argmax(axis=1), np.arange(len(own))
            found.append(pd.DataFrame({"did": dids[own], "type": rows["type"].iloc[0], "twin": dids[others[best]],
                                       "common_days": common[row, best], "likeness": likeness[row, best]}))

        for start in range(0, mine.sum() if len(right) else 0, STRIP):
            left = np.flatnonzero(mine)[start:start + STRIP]
            likeness, common = pair_likeness(moves[left], moves[right], min_days)
            likeness[left[:, None] == right] = -np.inf
            keep(left, right, likeness, common)
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                keep(right, left, likeness.T, common.T)
        out = pd.concat(found) if found else pd.DataFrame(columns=["did", "type", "twin", "common_days", "likeness"])
        return out[out["likeness"] > -np.inf]

    partners = pairs.groupBy("type", "low", "high").applyInPandas(
        compare, "did INT, type STRING, twin INT, common_days BIGINT, likeness DOUBLE")
    best = partners.groupBy("did", "type").agg(
        F.max(F.struct("likeness", (-F.col("twin")).alias("_order"), "twin", "common_days")).alias("best"))
    return best.select("did", "type", "best.twin", "best.common_days", "best.likeness")
