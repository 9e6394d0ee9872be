"""Feed quality: repeated readings, re-sent files, de-duplication, quarantine and ingest health.

Files can land more than once and single rows can be stored twice. These jobs find such
repeats, keep each file line once, and sort out the lines a report cannot use, with a reason.
Every grouping here is by file, position or reading content, so no device or type can become a
hot key; distinct counts are planned by Spark as two-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import (
    field,
    iso_day,
    is_valid_number,
    lenient_double,
    marker_to_null,
    strict_integer,
    whitespace_fields,
)
from linework.functions.fields import NULL_MARKER
from linework.operators.lookup import sized_broadcast
from linework.operators.records import MIN_FIELDS, parse_rows, reading_records
from linework.plans.devices import DEVICE_SQL_PREFIX, with_type
from linework.session import materialize

# Every reading row (short ones included) with its fields, for the checks below.
QUALITY_SQL_PREFIX = DEVICE_SQL_PREFIX + r"""
, rall AS (
  SELECT file, line_no, landed, line, len(f) AS n, f[2] AS d, f[3] AS v,
         regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_value,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS day
  FROM (SELECT file, line_no, landed, line,
               CASE WHEN regexp_replace(line, '\s+$', '') = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') END AS f
        FROM reading_file)
)
"""

# Valid readings that occur more than once with the same device, date and value.
DUPLICATE_READINGS_SQL = DEVICE_SQL_PREFIX + """
SELECT did, date, value, COUNT(*) AS copies, COUNT(DISTINCT file) AS files
FROM rd WHERE value IS NOT NULL GROUP BY did, date, value HAVING COUNT(*) >= 2
"""

# Files that landed at two or more times.
RESENT_FILES_SQL = """
SELECT file, COUNT(DISTINCT landed) AS landings, MIN(landed) AS first_landed, MAX(landed) AS last_landed,
       COUNT(DISTINCT line_no) AS lines, COUNT(*) AS stored_rows
FROM reading_file GROUP BY file HAVING COUNT(DISTINCT landed) >= 2
"""

# One row per file position at its first landing.
READING_LINES_DEDUPED_SQL = """
SELECT file, line_no, MIN(landed) AS landed, MIN(line) AS line FROM reading_file GROUP BY file, line_no
"""

# Daily means per (date, type) with each file position counted once.
DAILY_AVG_BY_TYPE_DEDUPED_SQL = DEVICE_SQL_PREFIX + """
, once AS (SELECT DISTINCT ON (file, line_no) did, date, value FROM rd)
SELECT o.date, COALESCE(d.type, '') AS type, COUNT(*) AS readings, AVG(o.value) AS avg_value
FROM once o LEFT JOIN reg d ON o.did = d.id
WHERE o.date IS NOT NULL AND o.value IS NOT NULL GROUP BY 1, 2
"""

# Rejected reading rows with the first reason that applies.
READING_QUARANTINE_SQL = QUALITY_SQL_PREFIX + """
SELECT file, line_no, landed, line,
       CASE WHEN n < 3 THEN 'short' WHEN NOT ok_value THEN 'bad_value' ELSE 'odd_date' END AS reason
FROM rall
WHERE n < 3 OR NOT ok_value OR (d <> '\\N' AND day IS NULL)
"""

# Parsed readings with their ISO day, as stored in the day-partitioned table.
READING_TABLE_BY_DAY_SQL = DEVICE_SQL_PREFIX + """
SELECT day, date, did, value, file, line_no, landed FROM rd
"""

# Delay in days between a reading's ISO date and its landing day, per landing day, with
# nearest-rank percentiles (the smallest delay whose running count reaches p of the rows).
READING_LANDING_DELAY_SQL = DEVICE_SQL_PREFIX + """
, d AS (
  SELECT CAST(landed AS DATE) AS landed_day, CAST(date_diff('day', day, CAST(landed AS DATE)) AS INTEGER) AS delay,
         COUNT(*) AS n
  FROM rd WHERE day IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, SUM(n) OVER (PARTITION BY landed_day ORDER BY delay) AS upto,
         SUM(n) OVER (PARTITION BY landed_day) AS total
  FROM d
)
SELECT landed_day, MAX(total) AS rows, MIN(delay) AS min_delay,
       MIN(delay) FILTER (WHERE upto >= 0.5 * total) AS median_delay,
       MIN(delay) FILTER (WHERE upto >= 0.9 * total) AS p90_delay,
       MAX(delay) AS max_delay, CAST(COALESCE(SUM(n) FILTER (WHERE delay >= 2), 0) AS BIGINT) AS late
FROM c GROUP BY landed_day
"""

# Outcome counts per landing day.
INGEST_HEALTH_BY_LANDED_DAY_SQL = QUALITY_SQL_PREFIX + """
SELECT CAST(landed AS DATE) AS landed_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE n < 3) AS short,
       COUNT(*) FILTER (WHERE n >= 3 AND NOT ok_value) AS bad_value,
       COUNT(*) FILTER (WHERE n >= 3 AND d = '\\N') AS undated,
       COUNT(*) FILTER (WHERE n >= 3 AND d <> '\\N' AND day IS NULL) AS odd_date,
       COUNT(*) FILTER (WHERE n >= 3 AND day <= CAST(landed AS DATE) - 2) AS late,
       COUNT(DISTINCT file) AS files
FROM rall GROUP BY 1
"""


def duplicate_readings(reading_lines: DataFrame) -> DataFrame:
    """(did, date, value) combinations on two or more valid rows, with copies and distinct files."""
    valid = reading_records(reading_lines, keep=("file",)).where(F.col("value").isNotNull())
    # Count per file first, then per reading: distinct files without expanding every row.
    per_file = valid.groupBy("did", "date", "value", "file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("did", "date", "value")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


def resent_files(reading_lines: DataFrame) -> DataFrame:
    """Files stored with two or more landing times: landings, first and last, lines and rows.

    The smallest and largest landing time per file name the re-sent files; distinct landings and
    lines, which expand every row they read, are then counted for the rows of those files only.
    """
    resent = materialize(
        reading_lines.groupBy("file")
        .agg(F.min("landed").alias("first"), F.max("landed").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select(F.col("file").alias("resent_file"))
    )
    return (
        reading_lines.join(sized_broadcast(resent), F.col("file").eqNullSafe(F.col("resent_file")), "left_semi")
        .groupBy("file")
        .agg(
            F.countDistinct("landed").alias("landings"),
            F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed"),
            F.countDistinct("line_no").alias("lines"),
            F.count(F.lit(1)).alias("stored_rows"),
        )
    )


def reading_lines_deduped(reading_lines: DataFrame) -> DataFrame:
    """Each (file, line_no) once, at its earliest landing; the text is the same in all copies.

    The line is a grouping key rather than an aggregate, so the aggregation buffer holds only
    the landing time and Spark aggregates by hash instead of sorting the whole table.
    """
    return reading_lines.groupBy("file", "line_no", "line").agg(F.min("landed").alias("landed")).select(
        "file", "line_no", "landed", "line"
    )


def daily_avg_by_type_deduped(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Daily means per (date, type) over all ids, each file position counted once."""
    readings = reading_records(reading_lines, keep=("file", "line_no"))
    kept = readings.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    # Copies of a position carry the same line, hence the same parsed fields: a distinct over
    # them keeps one per position with a hash aggregation.
    once = kept.select("file", "line_no", "did", "date", "value").distinct().select("did", "date", "value")
    return with_type(once, device_lines, "").groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value")
    )


def _checked(reading_lines: DataFrame) -> DataFrame:
    """Every reading row with its field count, date field, value validity and ISO day."""

    def typed(f):
        date_field = field(f, 2)
        return [
            F.size(f).alias("n_fields"),
            (date_field == F.lit(NULL_MARKER)).alias("undated"),
            is_valid_number(field(f, 3)).alias("valid_value"),
            iso_day(date_field).alias("day"),
        ]

    return parse_rows(reading_lines, ["file", "line_no", "landed", "line"], whitespace_fields("line"), typed)


def quarantine_reason(check_dates: bool = True) -> F.Column:
    """The first reason that applies: short, bad_value or (with ``check_dates``) odd_date;
    null for a clean row."""
    reason = F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short")).when(~F.col("valid_value"), F.lit("bad_value"))
    if check_dates:
        reason = reason.when(~F.col("undated") & F.col("day").isNull(), F.lit("odd_date"))
    return reason


def split_quarantine(reading_lines: DataFrame, check_dates: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean rows as typed readings, rejected rows with reasons), from one validation rule.

    With ``check_dates`` false, dates that are neither undated nor ISO stay clean. Each line is split once for both
    the check and its typed fields; device ids are typed in clean rows only, since one that is no number fails the job.
    """

    def typed(f):
        return [F.size(f).alias("n_fields"), field(f, 1).alias("id_text"), field(f, 2).alias("date_text"),
                lenient_double(field(f, 3)).alias("value")]

    keep = ["file", "line_no", "landed"]
    checked = parse_rows(reading_lines, [*keep, "line"], whitespace_fields("line"), typed).select(
        "*",
        (F.col("date_text") == F.lit(NULL_MARKER)).alias("undated"),
        F.col("value").isNotNull().alias("valid_value"),
        iso_day(F.col("date_text")).alias("day"),
    ).withColumn("reason", quarantine_reason(check_dates))
    rejected = checked.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    clean = checked.where(F.col("reason").isNull()).select(
        *keep,
        strict_integer(F.col("id_text"), "int", "device id").alias("did"),
        marker_to_null(F.col("date_text")).alias("date"),
        "value",
        "day",
    )
    return clean, rejected


def ingest_health_by_landed_day(reading_lines: DataFrame, late_days: int = 2) -> DataFrame:
    """Per landing day: rows, short, bad_value, undated, odd_date, late and distinct files."""
    checked = _checked(reading_lines)
    landed_day = F.to_date("landed")
    long_enough = F.col("n_fields") >= MIN_FIELDS
    late = long_enough & (F.col("day") <= F.date_sub(landed_day, late_days))
    return checked.groupBy(landed_day.alias("landed_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~long_enough, 1)).alias("short"),
        F.count(F.when(long_enough & ~F.col("valid_value"), 1)).alias("bad_value"),
        F.count(F.when(long_enough & F.col("undated"), 1)).alias("undated"),
        F.count(F.when(long_enough & ~F.col("undated") & F.col("day").isNull(), 1)).alias("odd_date"),
        F.count(F.when(late, 1)).alias("late"),
        F.countDistinct("file").alias("files"),
    )


def reading_landing_delay(reading_lines: DataFrame, late_days: int = 2) -> DataFrame:
    """Per landing day: ISO-dated rows, their delay in days from reading date to landing day
    (smallest, median, 90th percentile, largest) and how many arrived ``late_days`` or more late.

    Delays are whole days, so rows are first counted per (landing day, delay), a table bounded
    by landing days times distinct delays; exact nearest-rank percentiles come from running
    counts over that small table. This shows how much lateness a streaming job must allow.
    """
    readings = reading_records(reading_lines, keep=("landed",), with_day=True).where(F.col("day").isNotNull())
    landed_day = F.to_date("landed")
    counts = readings.groupBy(landed_day.alias("landed_day"), F.datediff(landed_day, "day").alias("delay")).agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("landed_day").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("landed_day")
    ranked = counts.withColumn("upto", F.sum("n").over(running)).withColumn("total", F.sum("n").over(whole))

    def first_reaching(p: float) -> F.Column:
        return F.min(F.when(F.col("upto") >= F.lit(p) * F.col("total"), F.col("delay")))

    return ranked.groupBy("landed_day").agg(
        F.max("total").alias("rows"),
        F.min("delay").alias("min_delay"),
        first_reaching(0.5).alias("median_delay"),
        first_reaching(0.9).alias("p90_delay"),
        F.max("delay").alias("max_delay"),
        F.coalesce(F.sum(F.when(F.col("delay") >= late_days, F.col("n"))), F.lit(0)).cast("bigint").alias("late"),
    )
