"""Reading analytics per device type, date and device: means, spreads, trends and windows.

Readings are typed by the registry with a measured broadcast join and then aggregated; every
aggregate here is combined map-side, so a device sending a third of all lines adds one partial
row per task, not a hot partition. Window functions run only over already-aggregated tables
(one row per type and day), whose size is bounded by types times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.operators.records import reading_records
from linework.plans.devices import DEVICE_SQL_PREFIX, iso_dated, with_type
from linework.session import materialize

# Origin of the day axis of the trend fit.
TREND_ORIGIN = "2025-03-03"

# Daily mean and count per (date, type) over all ids.
DAILY_AVG_BY_TYPE_ALL_DEVICES_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, COUNT(*) AS readings, AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.date IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""

# Daily means as known two days after the day began, beside their final values.
DAILY_AVG_REVISIONS_SQL = DEVICE_SQL_PREFIX + """
SELECT r.day, COALESCE(d.type, '') AS type,
       COUNT(*) FILTER (WHERE r.landed < r.day + INTERVAL 2 DAY) AS first_readings,
       AVG(r.value) FILTER (WHERE r.landed < r.day + INTERVAL 2 DAY) AS first_avg,
       COUNT(*) AS final_readings, AVG(r.value) AS final_avg, MAX(r.landed) AS last_landed
FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""

# Daily statistics per (date, did).
DAILY_AVG_BY_DEVICE_SQL = DEVICE_SQL_PREFIX + """
SELECT date, did, COUNT(*) AS readings, AVG(value) AS avg_value, MIN(value) AS min_value,
       MAX(value) AS max_value
FROM rd WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
"""

# Daily statistics per (date, type).
DAILY_STATS_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, COUNT(*) AS readings, MIN(r.value) AS min_value,
       MAX(r.value) AS max_value, AVG(r.value) AS avg_value, STDDEV_SAMP(r.value) AS stddev_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.date IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""

# Count and sum of every valid reading per type; unregistered ids under a null type.
TOTAL_BY_TYPE_ALL_READINGS_SQL = DEVICE_SQL_PREFIX + """
SELECT d.type, COUNT(*) AS readings, COUNT(*) FILTER (WHERE r.date IS NULL) AS undated,
       SUM(r.value) AS total_value
FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.value IS NOT NULL GROUP BY 1
"""

# Monthly means per type over ISO-dated valid readings.
MONTHLY_AVG_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT substr(r.date, 1, 7) AS month, COALESCE(d.type, '') AS type, COUNT(*) AS readings,
       AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""

# Counts and means by date and type with type subtotals and a grand total.
TYPE_DATE_ROLLUP_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, COUNT(*) AS readings, AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.date IS NOT NULL AND r.value IS NOT NULL
GROUP BY GROUPING SETS ((COALESCE(d.type, ''), r.date), (COALESCE(d.type, '')), ())
"""

# Distinct reporting devices per (date, type).
DAILY_DEVICE_COUNT_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, COUNT(DISTINCT r.did) AS devices, COUNT(*) AS readings
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.date IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""

# Per (type, day): the day's mean and the trailing seven-day mean and count.
MOVING_AVG_7D_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
, daily AS (
  SELECT COALESCE(d.type, '') AS type, r.day, SUM(r.value) AS s, COUNT(*) AS n
  FROM rd r LEFT JOIN reg d ON r.did = d.id
  WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
)
SELECT a.type, a.day, a.s / a.n AS avg_value, SUM(b.s) / SUM(b.n) AS avg_7d, SUM(b.n) AS readings_7d
FROM daily a JOIN daily b ON a.type = b.type AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.type, a.day, a.s, a.n
"""

# Change of each type's daily mean from its previous day with readings.
DAY_OVER_DAY_CHANGE_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
, daily AS (
  SELECT COALESCE(d.type, '') AS type, r.day, AVG(r.value) AS avg_value
  FROM rd r LEFT JOIN reg d ON r.did = d.id
  WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
)
SELECT type, day, avg_value, LAG(day) OVER w AS prev_day, avg_value - LAG(avg_value) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY type ORDER BY day)
"""

# Daily means on every day of each type's span, carrying the last mean over empty days.
DAILY_AVG_GAP_FILLED_SQL = DEVICE_SQL_PREFIX + """
, daily AS (
  SELECT COALESCE(d.type, '') AS type, r.day, AVG(r.value) AS avg_value
  FROM rd r LEFT JOIN reg d ON r.did = d.id
  WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT type, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY type
)
SELECT s.type, s.day,
       LAST_VALUE(d.avg_value IGNORE NULLS) OVER (PARTITION BY s.type ORDER BY s.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_value,
       d.avg_value IS NULL AS filled
FROM span s LEFT JOIN daily d ON s.type = d.type AND s.day = d.day
"""

# Least-squares line of value over days since the origin, per type.
VALUE_TREND_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
, pts AS (
  SELECT COALESCE(d.type, '') AS type, CAST(date_diff('day', DATE '2025-03-03', r.day) AS DOUBLE) AS x,
         r.value AS y
  FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.day IS NOT NULL AND r.value IS NOT NULL
)
SELECT type, COUNT(*) AS readings, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept,
       CASE WHEN VAR_POP(y) > 0 THEN POWER(COVAR_POP(x, y), 2) / (VAR_POP(x) * VAR_POP(y)) END AS r2
FROM pts GROUP BY type HAVING COUNT(DISTINCT x) >= 2
"""

# Ten equal-width bins per type between its smallest and largest value.
VALUE_HISTOGRAM_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
, v AS (
  SELECT COALESCE(d.type, '') AS type, r.value FROM rd r LEFT JOIN reg d ON r.did = d.id
  WHERE r.value IS NOT NULL
), b AS (
  SELECT v.type, v.value, m.lo, m.hi,
         CASE WHEN m.hi = m.lo THEN 0 ELSE LEAST(CAST(FLOOR(10 * (v.value - m.lo) / (m.hi - m.lo)) AS INTEGER), 9) END AS bin
  FROM v JOIN (SELECT type, MIN(value) AS lo, MAX(value) AS hi FROM v GROUP BY type) m ON v.type = m.type
)
SELECT type, bin, lo + bin * (hi - lo) / 10 AS low, lo + bin * (hi - lo) / 10 + (hi - lo) / 10 AS high,
       COUNT(*) AS readings
FROM b GROUP BY type, bin, lo, hi
"""

# Readings more than four population standard deviations from their type's mean.
OUTLIER_READINGS_SQL = DEVICE_SQL_PREFIX + """
, v AS (
  SELECT r.file, r.line_no, r.did, r.date, r.value, COALESCE(d.type, '') AS type
  FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.value IS NOT NULL
), s AS (SELECT type, AVG(value) AS mean, STDDEV_POP(value) AS sd FROM v GROUP BY type)
SELECT v.file, v.line_no, v.did, v.date, v.value, v.type, (v.value - s.mean) / s.sd AS z
FROM v JOIN s ON v.type = s.type WHERE ABS(v.value - s.mean) > 4 * s.sd
"""


def valid_readings(reading_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings with a valid value: ``keep`` columns plus did, date and value."""
    readings = reading_records(reading_lines, keep=keep)
    return readings.where(F.col("value").isNotNull()).select(*keep, "did", "date", "value")


def dated_typed(device_lines: DataFrame, reading_lines: DataFrame, default: str | None = "") -> DataFrame:
    """Dated valid readings with their type."""
    dated = valid_readings(reading_lines).where(F.col("date").isNotNull())
    return with_type(dated, device_lines, default)


def iso_typed(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """ISO-dated valid readings with ``day`` and their type ('' when unregistered)."""
    dated = iso_dated(valid_readings(reading_lines).where(F.col("date").isNotNull()))
    return with_type(dated, device_lines, "")


def daily_avg_by_type_all_devices(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Count and mean of dated valid readings per (date, type), over every device id."""
    return dated_typed(device_lines, reading_lines).groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value")
    )


def daily_avg_revisions(device_lines: DataFrame, reading_lines: DataFrame, publish_after_days: int = 2) -> DataFrame:
    """Each (day, type) mean as first published beside its final value, and when its last reading landed.

    A day is first published at midnight ``publish_after_days`` days later, from what landed before then;
    without such readings ``first_readings`` is 0 and ``first_avg`` null.
    """
    dated = reading_records(reading_lines, keep=("landed",), with_day=True).where(
        F.col("day").isNotNull() & F.col("value").isNotNull()
    )
    in_time = F.col("landed") < F.date_add("day", publish_after_days).cast("timestamp_ntz")
    return with_type(dated.select("did", "day", "value", "landed"), device_lines, "").groupBy("day", "type").agg(
        F.count(F.when(in_time, 1)).alias("first_readings"),
        F.avg(F.when(in_time, F.col("value"))).alias("first_avg"),
        F.count(F.lit(1)).alias("final_readings"),
        F.avg("value").alias("final_avg"),
        F.max("landed").alias("last_landed"),
    )


def daily_avg_by_device(reading_lines: DataFrame) -> DataFrame:
    """Count, mean, smallest and largest dated valid reading per (date, did)."""
    dated = valid_readings(reading_lines).where(F.col("date").isNotNull())
    return dated.groupBy("date", "did").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daily_stats_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Count, extremes, mean and sample standard deviation per (date, type)."""
    return dated_typed(device_lines, reading_lines).groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def total_by_type_all_readings(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Count, undated count and sum of every valid reading per type (null type when unregistered)."""
    typed = with_type(valid_readings(reading_lines), device_lines, default=None)
    return typed.groupBy("type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
        F.sum("value").alias("total_value"),
    )


def monthly_avg_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Count and mean per (YYYY-MM, type) over ISO-dated valid readings."""
    typed = iso_typed(device_lines, reading_lines)
    return typed.groupBy(F.substring("date", 1, 7).alias("month"), "type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value")
    )


def type_date_rollup(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Counts and means per (date, type), per type (date null) and overall (both null).

    Readings are summed per (date, type) first; only those sums are expanded for the rollup.
    """
    finest = dated_typed(device_lines, reading_lines).groupBy("type", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )
    rolled = finest.rollup("type", "date").agg(
        F.sum("n").alias("readings"), (F.sum("s") / F.sum("n")).alias("avg_value")
    )
    return rolled.select("date", "type", "readings", "avg_value")


def daily_device_count_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Distinct reporting devices and readings per (date, type)."""
    # Count per device first, then per (date, type): distinct devices without expanding rows.
    per_device = dated_typed(device_lines, reading_lines).groupBy("date", "type", "did").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("date", "type").agg(F.count(F.lit(1)).alias("devices"), F.sum("n").alias("readings"))


def daily_sums_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Per (type, day) over ISO-dated valid readings: sum ``s`` and count ``n``."""
    return iso_typed(device_lines, reading_lines).groupBy("type", "day").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")
    )


def moving_avg_7d_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Per (type, day) with readings: the day's mean and the mean over that day and the six before."""
    daily = daily_sums_by_type(device_lines, reading_lines)
    week = (
        Window.partitionBy("type")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "type",
        "day",
        (F.col("s") / F.col("n")).alias("avg_value"),
        (F.sum("s").over(week) / F.sum("n").over(week)).alias("avg_7d"),
        F.sum("n").over(week).alias("readings_7d"),
    )


def day_over_day_change_by_type(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Each type's daily mean, its previous day with readings, and the change since then."""
    daily = daily_sums_by_type(device_lines, reading_lines).select(
        "type", "day", (F.col("s") / F.col("n")).alias("avg_value")
    )
    by_day = Window.partitionBy("type").orderBy("day")
    return daily.select(
        "type",
        "day",
        "avg_value",
        F.lag("day").over(by_day).alias("prev_day"),
        (F.col("avg_value") - F.lag("avg_value").over(by_day)).alias("change"),
    )


def daily_avg_gap_filled(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Every day of each type's span with the day's mean, or the last earlier mean (filled)."""
    daily = daily_sums_by_type(device_lines, reading_lines).select(
        "type", "day", (F.col("s") / F.col("n")).alias("avg_value")
    )
    spans = daily.groupBy("type").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("type", F.explode(F.sequence("first", "last")).alias("day"))
    joined = calendar.join(daily, ["type", "day"], "left")
    upto = Window.partitionBy("type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "type",
        "day",
        F.last("avg_value", ignorenulls=True).over(upto).alias("avg_value"),
        F.col("avg_value").isNull().alias("filled"),
    )


def value_trend_by_type(device_lines: DataFrame, reading_lines: DataFrame,
                        origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of value over days since ``origin``, per type with two or more days."""
    pts = iso_typed(device_lines, reading_lines).select(
        "type", F.datediff("day", F.lit(origin).cast("date")).cast("double").alias("x"), F.col("value").alias("y")
    )
    stats = pts.groupBy("type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).where(F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return stats.select(
        "type",
        "readings",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def typed_values(device_lines: DataFrame, reading_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every valid reading, dated or not, with its type ('' when unregistered)."""
    return with_type(valid_readings(reading_lines, keep=keep), device_lines, "")


def value_histogram_by_type(device_lines: DataFrame, reading_lines: DataFrame, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per type over [min, max]; the maximum falls in the last bin."""
    values = typed_values(device_lines, reading_lines).select("type", "value")
    # Stored once: measuring it for the broadcast must not repeat the pass over all readings.
    bounds = materialize(values.groupBy("type").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    width = F.col("hi") - F.col("lo")
    raw = F.floor(F.lit(bins) * (F.col("value") - F.col("lo")) / width).cast("int")
    binned = values.join(sized_broadcast(bounds), "type").select(
        "type", "lo", "hi", F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).alias("bin")
    )
    counts = binned.groupBy("type", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("readings"))
    low = F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins
    return counts.select(
        "type", "bin", low.alias("low"), (low + (F.col("hi") - F.col("lo")) / bins).alias("high"), "readings"
    )


def outlier_readings(device_lines: DataFrame, reading_lines: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their type's mean."""
    values = typed_values(device_lines, reading_lines, keep=("file", "line_no"))
    stats = materialize(values.groupBy("type").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")))
    joined = values.join(sized_broadcast(stats), "type")
    far = joined.where(F.abs(F.col("value") - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
    return far.select(
        "file", "line_no", "did", "date", "value", "type", ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z")
    )
