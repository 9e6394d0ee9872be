"""Estimates over the full feed: sketches, exact and robust quantiles, heavy hitters, samples.

Sketch aggregates (HyperLogLog for distinct devices, the Greenwald-Khanna summary behind
``percentile_approx``) merge map-side like sums, so they cost one pass and a small shuffle.
Exact quantiles and sigma clipping run as a few aggregation passes over a stored copy of the
(type, value) pairs instead of sorting any group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.quantiles import exact_quantiles
from linework.operators.robust import sigma_clip
from linework.operators.sampling import bernoulli_sample
from linework.plans.devices import DEVICE_SQL_PREFIX
from linework.plans.readings import dated_typed, typed_values, valid_readings
from linework.plans.salary import counted_lines
from linework.session import materialize

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error; small groups are
# counted exactly because the sketch keeps individual hashes until it fills.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: relative rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10000

# Exact median and quartiles per type (linear interpolation between closest ranks).
VALUE_MEDIAN_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT COALESCE(d.type, '') AS type, COUNT(*) AS readings,
       QUANTILE_CONT(r.value, 0.25) AS q1, QUANTILE_CONT(r.value, 0.5) AS median,
       QUANTILE_CONT(r.value, 0.75) AS q3
FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.value IS NOT NULL GROUP BY 1
"""


def approx_daily_device_count_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Exact readings and estimated distinct devices per (date, type)."""
    typed = dated_typed(device_lines, reading_lines)
    return typed.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("did", HLL_LG_K)).alias("devices"),
    )


def approx_value_quantiles_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Readings and approximate 50th, 90th and 99th percentile value per type."""
    values = typed_values(device_lines, reading_lines)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("type").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "type", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_salary_quantiles_by_dept(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Counted lines and approximate median and 90th percentile salary per department name."""
    counted = counted_lines(emp_lines, dept_lines)
    q = F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY)
    return counted.groupBy("dname").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "dname", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_heavy_devices(reading_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all valid readings, with their reading counts.

    One pass over the readings builds per-device counts (combined map-side, one row per
    device); the threshold is then read from that small stored table.
    """
    per_device = materialize(
        valid_readings(reading_lines).groupBy("did").agg(F.count(F.lit(1)).alias("est_readings"))
    )
    total = per_device.agg(F.sum("est_readings")).first()[0] or 0
    return per_device.where(F.col("est_readings") >= F.lit(share * total))


def reading_sample_by_type(device_lines: DataFrame, reading_lines: DataFrame,
                           fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Valid readings each kept with probability ``fraction``, so every type is sampled alike.

    Rows are told apart by ``stored_row`` where ``reading_lines`` has it, so copies of a row stored twice
    are kept or left independently.
    """
    row = [c for c in ("stored_row",) if c in reading_lines.columns]
    values = typed_values(device_lines, reading_lines, keep=("file", "line_no", "landed", *row))
    sample = bernoulli_sample(values, ["file", "line_no", "landed", "type", *row], fraction, seed)
    return sample.select("type", "file", "line_no", "landed", "did", "date", "value")


def value_median_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Exact first quartile, median and third quartile of valid values per type."""
    values = typed_values(device_lines, reading_lines).select("type", "value")
    q = exact_quantiles(values, "type", "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return q.select("type", F.col("n").alias("readings"), "q1", "median", "q3")


def sigma_clipped_mean_by_type(device_lines: DataFrame, reading_lines: DataFrame,
                               sigmas: float = 3.0, max_rounds: int = 20) -> DataFrame:
    """Mean and spread per type after repeatedly dropping values beyond ``sigmas`` deviations."""
    values = typed_values(device_lines, reading_lines).select("type", "value")
    return sigma_clip(values, "type", "value", sigmas, max_rounds)
