"""Value levels of single devices: constant offsets from their type, and lasting shifts over time.

Both start from one row per device and day, built with map-side combined sums, so a device that sends a
third of all lines counts as many rows as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.records import reading_records
from linework.plans.devices import DEVICE_SQL_PREFIX, types_by_did
from linework.session import materialize

CALIBRATION_ROUNDS = 10
MIN_SIDE = 10

# Gains this close to the largest one, relative to it, count as equal.
GAIN_TOLERANCE = 1e-9

# Typical and expected value per device (DuckDB SQL): levels and offsets are medians taken in turn.
DEVICE_CALIBRATION_SQL = (
    DEVICE_SQL_PREFIX
    + """
, m AS MATERIALIZED (
  SELECT r.did, d.type, r.day, AVG(r.value) AS m FROM rd r JOIN reg d ON r.did = d.id
  WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY ALL
), o0 AS MATERIALIZED (SELECT DISTINCT did, 0.0::DOUBLE AS offs FROM m)
"""
    + "".join(
        f"""
, l{i} AS MATERIALIZED (SELECT type, day, median(m - offs) AS level FROM m JOIN o{i - 1} USING (did) GROUP BY ALL)
, o{i} AS MATERIALIZED (SELECT did, median(m - level) AS offs FROM m JOIN l{i} USING (type, day) GROUP BY did)
"""
        for i in range(1, CALIBRATION_ROUNDS + 1)
    )
    + f"""
SELECT did, type, COUNT(*) AS days, median(m) AS typical_value, median(m) - any_value(offs) AS expected_value
FROM m JOIN o{CALIBRATION_ROUNDS} USING (did) GROUP BY did, type
"""
)

# The day that splits each device's values best into two levels (DuckDB SQL), from all pairs of day and reading.
DEVICE_LEVEL_SHIFTS_SQL = DEVICE_SQL_PREFIX + f"""
, v AS MATERIALIZED (SELECT did, day, value FROM rd WHERE day IS NOT NULL AND value IS NOT NULL)
, a AS (SELECT did, AVG(value) AS mean, SUM(1) AS n, var_pop(value) * COUNT(*) AS spread FROM v
        GROUP BY did HAVING MIN(value) < MAX(value))
, s AS (
  SELECT d.did, d.day, COUNT(*) FILTER (WHERE v.day < d.day) AS n1, AVG(v.value) FILTER (WHERE v.day < d.day) AS a1,
         COUNT(*) FILTER (WHERE v.day >= d.day) AS n2, AVG(v.value) FILTER (WHERE v.day >= d.day) AS a2
  FROM (SELECT DISTINCT did, day FROM v) d JOIN v ON d.did = v.did GROUP BY d.did, d.day
), g AS (
  SELECT s.*, a.spread, n1 * (a1 - mean) ** 2 + n2 * (a2 - mean) ** 2 AS gain FROM s JOIN a USING (did)
  WHERE n1 >= {MIN_SIDE} AND n2 >= {MIN_SIDE}
), b AS (SELECT *, MAX(gain) OVER (PARTITION BY did) AS best FROM g)
SELECT did, day AS shift_day, n1 AS readings_before, a1 AS avg_before, n2 AS readings_after, a2 AS avg_after,
       gain / spread AS explained
FROM b WHERE gain >= best * (1 - {GAIN_TOLERANCE}) QUALIFY ROW_NUMBER() OVER (PARTITION BY did ORDER BY day) = 1
"""


def _dated_values(reading_lines: DataFrame) -> DataFrame:
    readings = reading_records(reading_lines, keep=(), with_day=True)
    return readings.where(F.col("day").isNotNull() & F.col("value").isNotNull()).select("did", "day", "value")


def device_calibration(device_lines: DataFrame, reading_lines: DataFrame,
                       rounds: int = CALIBRATION_ROUNDS) -> DataFrame:
    """Per registered device: days with readings, its typical value, and the value to expect without its offset.

    Daily means are explained as the level of the device's type on that day plus an offset of the device.
    Each round sets the levels to medians over devices, then the offsets to medians over days. The largest
    group holds one type's devices on one day, so it is bounded by the registry, not by the readings.
    Offsets are stored after each round: one row per device.
    """
    per_day = _dated_values(reading_lines).groupBy("did", "day").agg(F.avg("value").alias("m"))
    means = materialize(per_day.join(types_by_did(device_lines), "did"))
    offsets = None
    for _ in range(rounds):
        corrected = means.withColumn("offset", F.lit(0.0)) if offsets is None else means.join(offsets, "did")
        levels = corrected.groupBy("type", "day").agg(F.median(F.col("m") - F.col("offset")).alias("level"))
        offsets = materialize(
            means.join(levels, ["type", "day"]).groupBy("did").agg(F.median(F.col("m") - F.col("level")).alias("offset"))
        )
    typical = means.groupBy("did", "type").agg(F.count(F.lit(1)).alias("days"), F.median("m").alias("typical_value"))
    return typical.join(offsets, "did").select(
        "did", "type", "days", "typical_value", (F.col("typical_value") - F.col("offset")).alias("expected_value")
    )


def device_level_shifts(reading_lines: DataFrame, min_side: int = MIN_SIDE) -> DataFrame:
    """Per device, the day that best splits its values into an earlier and a later level.

    ``explained`` is the share of the squared deviations from the common mean that vanishes when each side has
    its own mean. Devices without ``min_side`` readings on both sides of any day, or with one value only, are
    left out; of equally good days the first counts.
    """
    daily = _dated_values(reading_lines).groupBy("did", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"),
        F.min("value").alias("least"), F.max("value").alias("most"),
    )
    device = Window.partitionBy("did")
    before = device.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    centred = daily.select(
        "did", "day", "n", "m", "v",
        F.sum("n").over(device).alias("n_all"),
        (F.sum(F.col("n") * F.col("m")).over(device) / F.sum("n").over(device)).alias("mean"),
        (F.min("least").over(device) < F.max("most").over(device)).alias("varies"),
    ).where("varies").withColumn("d", F.col("m") - F.col("mean"))
    # Deviations from the device's mean sum to zero, so one running sum describes both sides.
    splits = centred.select(
        "did", "day", "mean",
        F.sum("n").over(before).alias("n1"),
        (F.col("n_all") - F.sum("n").over(before)).alias("n2"),
        F.sum(F.col("n") * F.col("d")).over(before).alias("c"),
        F.sum(F.col("n") * (F.col("v") + F.col("d") * F.col("d"))).over(device).alias("spread"),
    ).where((F.col("n1") >= min_side) & (F.col("n2") >= min_side))
    gains = splits.withColumn("gain", F.col("c") * F.col("c") * (1 / F.col("n1") + 1 / F.col("n2")))
    best = gains.withColumn("best", F.max("gain").over(device)).where(
        F.col("gain") >= F.col("best") * (1 - GAIN_TOLERANCE)
    )
    first = best.groupBy("did").agg(F.min_by(F.struct("day", "mean", "n1", "n2", "c", "gain", "spread"), "day").alias("s"))
    return first.select("did", "s.*").select(
        "did", F.col("day").alias("shift_day"),
        F.col("n1").alias("readings_before"), (F.col("mean") + F.col("c") / F.col("n1")).alias("avg_before"),
        F.col("n2").alias("readings_after"), (F.col("mean") - F.col("c") / F.col("n2")).alias("avg_after"),
        (F.col("gain") / F.col("spread")).alias("explained"),
    )
