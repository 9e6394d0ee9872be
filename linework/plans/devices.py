"""Device reports: readings enriched with the device registry.

The registry gives each device id its current type (last valid line wins). Readings join it on
the integer id; the registry is broadcast after its size is measured, so the hot device never
concentrates in one task. Where a full outer join is needed, readings are first summed per id
(map-side combined), so each id reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import iso_day
from linework.operators.aggregate import agg_avg_composite_key, agg_sum_two_level
from linework.operators.clean import fill_unmatched_label, filter_id_range, filter_not_null_date, filter_null_date
from linework.operators.lookup import join_full_outer, sized_broadcast
from linework.operators.order import sort_key_desc, sort_mixed_direction
from linework.operators.records import current_types, device_records, reading_records, registry
from linework.operators.union import union_tagged_sources
from linework.session import materialize

# Order of the daily means report.
DAILY_ORDER = [("date", "desc"), ("type", "asc")]

# DuckDB SQL over the raw line tables: registry and reading lines parsed by the device rules.
# ``dev`` holds valid registry lines, ``reg`` the current type per id, ``rd`` readings with
# three or more fields (date null when undated, value null when invalid).
DEVICE_SQL_PREFIX = r"""
WITH dev AS (
  SELECT line_no, CAST(f[1] AS INTEGER) AS id, f[2] AS type, f[3] AS serial, len(f) AS n_fields
  FROM (SELECT line_no,
               CASE WHEN regexp_replace(line, '\s+$', '') = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') END AS f
        FROM device_file)
  WHERE len(f) >= 3
), reg AS (
  SELECT id, max_by(type, line_no) AS type, max(line_no) AS line_no, COUNT(*) AS lines FROM dev GROUP BY id
), rd AS (
  SELECT file, line_no, landed, CAST(f[1] AS INTEGER) AS did,
         CASE WHEN f[2] <> '\N' THEN f[2] END AS date, f[3] AS value_text,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(f[3] AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS day
  FROM (SELECT file, line_no, landed,
               CASE WHEN regexp_replace(line, '\s+$', '') = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') END AS f
        FROM reading_file)
  WHERE len(f) >= 3
)
"""

# Undated totals per type for ids 1 to 999, idle registered devices included.
UNDATED_TOTAL_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT COALESCE(d.type, 'unknown') AS type, COALESCE(SUM(r.value), 0.0) AS total_value
FROM (SELECT * FROM rd WHERE did > 0 AND did < 1000 AND date IS NULL) r
FULL JOIN (SELECT id, type FROM reg WHERE id > 0 AND id < 1000) d ON r.did = d.id
GROUP BY 1 ORDER BY 1 DESC
"""

# Undated totals per device id 1 to 999.
UNDATED_TOTAL_BY_DEVICE_SQL = DEVICE_SQL_PREFIX + """
SELECT COALESCE(r.did, d.id) AS id, COALESCE(d.type, 'unknown') AS type,
       COALESCE(r.readings, 0) AS readings, COALESCE(r.total, 0.0) AS total_value
FROM (SELECT did, COUNT(*) AS readings, SUM(value) AS total FROM rd
      WHERE did > 0 AND did < 1000 AND date IS NULL GROUP BY did) r
FULL JOIN (SELECT id, type FROM reg WHERE id > 0 AND id < 1000) d ON r.did = d.id
"""

# Daily means per (date, type) for ids 1 to 9.
DAILY_AVG_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.did > 0 AND r.did < 10 AND r.date IS NOT NULL AND r.value IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

# The registry: current type, winning line and valid line count per id.
DEVICE_REGISTRY_SQL = DEVICE_SQL_PREFIX + """
SELECT id, type, line_no, lines FROM reg
"""

# Every valid registry line.
DEVICE_RECORDS_SQL = DEVICE_SQL_PREFIX + """
SELECT line_no, id, type, serial, CAST(n_fields AS INTEGER) AS n_fields FROM dev
"""

# Every reading row with three or more fields.
READING_RECORDS_SQL = DEVICE_SQL_PREFIX + """
SELECT file, line_no, landed, did, date, value_text, value FROM rd
"""

# Registry and reading records in one table.
TAGGED_UNION_RECORDS_SQL = DEVICE_SQL_PREFIX + """
SELECT 'device' AS source, id, type, NULL AS date, NULL AS value_text FROM dev
UNION ALL
SELECT 'reading', did, NULL, date, value_text FROM rd
"""

# Registered devices per current type.
DEVICE_TYPE_COUNTS_SQL = DEVICE_SQL_PREFIX + """
SELECT type, COUNT(*) AS devices FROM reg GROUP BY type
"""

# Ids on several valid registry lines with every type they carried.
DEVICE_TYPE_CONFLICTS_SQL = DEVICE_SQL_PREFIX + """
SELECT r.id, r.type AS current_type, t.types, r.lines
FROM reg r JOIN (
  SELECT id, list(type ORDER BY first_line) AS types
  FROM (SELECT id, type, MIN(line_no) AS first_line FROM dev GROUP BY id, type) GROUP BY id
) t ON r.id = t.id
WHERE r.lines >= 2
"""

# Reading ids without a registry line.
ORPHAN_READING_IDS_SQL = DEVICE_SQL_PREFIX + """
SELECT did, COUNT(*) AS readings, COUNT(*) FILTER (WHERE date IS NULL) AS undated,
       COUNT(value) AS valid
FROM rd WHERE did NOT IN (SELECT id FROM reg) GROUP BY did
"""

# Registered ids with no reading row.
IDLE_DEVICES_SQL = DEVICE_SQL_PREFIX + """
SELECT id, type FROM reg WHERE id NOT IN (SELECT did FROM rd)
"""

# The five devices with most valid readings per type.
TOP_DEVICES_BY_TYPE_SQL = DEVICE_SQL_PREFIX + """
SELECT type, CAST(rank AS INTEGER) AS rank, did, readings FROM (
  SELECT g.type, g.did, g.readings,
         ROW_NUMBER() OVER (PARTITION BY g.type ORDER BY g.readings DESC, g.did) AS rank
  FROM (SELECT reg.type, rd.did, COUNT(*) AS readings FROM rd JOIN reg ON rd.did = reg.id
        WHERE rd.value IS NOT NULL GROUP BY reg.type, rd.did) g
) WHERE rank <= 5
"""

# Reading line counts by kind and ISO date span per id.
DEVICE_READING_COUNTS_SQL = DEVICE_SQL_PREFIX + """
SELECT did, COUNT(*) AS lines, COUNT(value) AS valid, COUNT(*) FILTER (WHERE date IS NULL) AS undated,
       COUNT(*) / (SELECT COUNT(*) FROM rd) AS share, MIN(day) AS first_day, MAX(day) AS last_day
FROM rd GROUP BY did
"""

# Days without valid readings between each device's first and last ISO day.
DEVICE_MISSING_DAYS_SQL = DEVICE_SQL_PREFIX + """
SELECT did, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(DISTINCT day) AS active_days,
       CAST(date_diff('day', MIN(day), MAX(day)) + 1 - COUNT(DISTINCT day) AS BIGINT) AS missing_days
FROM rd WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY did
"""


def types_by_did(device_lines: DataFrame) -> DataFrame:
    """The registry as (did, type), ready to join readings."""
    return current_types(device_lines).withColumnRenamed("id", "did")


def with_type(readings: DataFrame, device_lines: DataFrame, default: str | None = "") -> DataFrame:
    """Readings with their device's current type; ``default`` for unregistered ids."""
    return join_types(readings, sized_broadcast(types_by_did(device_lines)), default)


def join_types(readings: DataFrame, types: DataFrame, default: str | None = "") -> DataFrame:
    """Readings left-joined to a prepared (did, type) table, for jobs that reuse one registry."""
    joined = readings.join(types, "did", "left")
    if default is None:
        return joined
    return fill_unmatched_label(joined, "type", default)


def prepared_types(device_lines: DataFrame) -> DataFrame:
    """The registry as (did, type), stored once and marked for broadcast if small enough.

    Streaming jobs call this once per run and join every micro-batch to the result, instead
    of parsing and measuring the registry again for each batch.
    """
    return sized_broadcast(materialize(types_by_did(device_lines)))


def device_records_table(device_lines: DataFrame) -> DataFrame:
    """Every registry line with three or more fields, typed."""
    return device_records(device_lines)


def device_registry(device_lines: DataFrame) -> DataFrame:
    """Current type per id, its winning line and how many valid lines the id has."""
    return registry(device_lines)


def reading_records_table(reading_lines: DataFrame) -> DataFrame:
    """Every reading row with three or more fields, typed; repeats kept."""
    return reading_records(reading_lines)


def tagged_union_records(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Registry and reading records keyed on device id, each row marked with its source."""
    devices = device_records(device_lines).select("id", "type")
    readings = reading_records(reading_lines, keep=()).select(F.col("did").alias("id"), "date", "value_text")
    merged = union_tagged_sources({"device": devices, "reading": readings})
    return merged.select("source", "id", "type", "date", "value_text")


def undated_readings(reading_lines: DataFrame, low: int, high: int) -> DataFrame:
    """Undated readings of ids in (low, high)."""
    recs = reading_records(reading_lines, keep=()).withColumnRenamed("did", "id")
    return filter_null_date(filter_id_range(recs, "id", low, high), "date")


def with_registered(per_id: DataFrame, device_lines: DataFrame, low: int, high: int, default: str) -> DataFrame:
    """``per_id`` with the type of each id, and rows for registered ids in (low, high) that it lacks."""
    joined = join_full_outer(per_id, filter_id_range(current_types(device_lines), "id", low, high), "id")
    return fill_unmatched_label(joined, "type", default)


def undated_sums(device_lines: DataFrame, reading_lines: DataFrame, low: int, high: int, default: str) -> DataFrame:
    """Per id in (low, high), registered or sending: type, undated lines, valid ones of them, and their sum."""
    per_id = undated_readings(reading_lines, low, high).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("counted"), F.sum("value").alias("total_value")
    )
    return with_registered(per_id, device_lines, low, high, default).select(
        "id", "type", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("readings", "counted")),
        F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value"),
    )


def undated_total_by_device(device_lines: DataFrame, reading_lines: DataFrame,
                            low: int = 0, high: int = 1000, default: str = "unknown") -> DataFrame:
    """Undated reading count and total per id in (low, high), registered ids without readings included."""
    return undated_sums(device_lines, reading_lines, low, high, default).drop("counted")


def undated_total_by_type(device_lines: DataFrame, reading_lines: DataFrame,
                          low: int = 0, high: int = 1000, default: str = "unknown") -> DataFrame:
    """Undated reading totals per type, descending by type; idle types total 0.0."""
    return sort_key_desc(agg_sum_two_level(
        undated_readings(reading_lines, low, high), ["id"], ["type"], "value", "total_value",
        attach=lambda per_id: with_registered(per_id, device_lines, low, high, default)), "type")


def dated_readings(device_lines: DataFrame, reading_lines: DataFrame, low: int, high: int, default: str) -> DataFrame:
    """Dated valid readings of ids in (low, high): date, value and the device's type."""
    dated = filter_not_null_date(filter_id_range(reading_records(reading_lines, keep=()), "did", low, high), "date")
    return with_type(dated.where(F.col("value").isNotNull()).select("did", "date", "value"), device_lines, default)


def daily_avg_by_type(device_lines: DataFrame, reading_lines: DataFrame,
                      low: int = 0, high: int = 10, default: str = "") -> DataFrame:
    """Mean of dated valid readings per (date, type) for ids in (low, high); date desc, type asc."""
    typed = dated_readings(device_lines, reading_lines, low, high, default)
    return sort_mixed_direction(agg_avg_composite_key(typed, ["date", "type"], "value"), DAILY_ORDER)


def device_type_counts(device_lines: DataFrame) -> DataFrame:
    """Registered devices per current type."""
    return current_types(device_lines).groupBy("type").agg(F.count(F.lit(1)).alias("devices"))


def device_type_conflicts(device_lines: DataFrame) -> DataFrame:
    """Ids on several valid lines: current type, the types carried in order of first use, lines."""
    recs = device_records(device_lines)
    per_id = recs.groupBy("id").agg(
        F.max_by("type", "line_no").alias("current_type"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("lines") >= 2)
    # First line per (id, type), then the few distinct types of each id in that order.
    firsts = recs.groupBy("id", "type").agg(F.min("line_no").alias("first_line"))
    types = firsts.groupBy("id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_line", "type"))), lambda s: s["type"]).alias("types")
    )
    return per_id.join(types, "id").select("id", "current_type", "types", "lines")


def orphan_reading_ids(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Ids that send readings but have no valid registry line, with their counts."""
    readings = reading_records(reading_lines, keep=())
    per_id = readings.groupBy("did").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
        F.count("value").alias("valid"),
    )
    known = current_types(device_lines).select(F.col("id").alias("did"))
    return per_id.join(sized_broadcast(known), "did", "left_anti")


def idle_devices(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Registered ids with no reading row at all."""
    senders = reading_records(reading_lines, keep=()).select(F.col("did").alias("id")).distinct()
    return current_types(device_lines).join(senders, "id", "left_anti").select("id", "type")


def top_devices_by_type(device_lines: DataFrame, reading_lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` registered devices with most valid readings per type; ties by id ascending."""
    valid = reading_records(reading_lines, keep=()).where(F.col("value").isNotNull())
    per_id = valid.groupBy("did").agg(F.count(F.lit(1)).alias("readings"))
    typed = per_id.join(sized_broadcast(types_by_did(device_lines)), "did", "inner")
    order = Window.partitionBy("type").orderBy(F.desc("readings"), F.asc("did"))
    ranked = typed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("type", F.col("rank").cast("int").alias("rank"), "did", "readings")


def device_reading_counts(reading_lines: DataFrame) -> DataFrame:
    """Per id: lines, valid and undated lines, share of all lines, first and last ISO day."""
    readings = reading_records(reading_lines, keep=(), with_day=True)
    per_id = materialize(
        readings.groupBy("did").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("value").alias("valid"),
            F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    all_lines = per_id.agg(F.sum("lines")).first()[0] or 0
    share = F.col("lines").cast("double") / F.lit(float(all_lines) if all_lines else None).cast("double")
    return per_id.select("did", "lines", "valid", "undated", share.alias("share"), "first_day", "last_day")


def device_missing_days(reading_lines: DataFrame) -> DataFrame:
    """Per id: first and last ISO day with a valid reading, active days, and days without one."""
    readings = reading_records(reading_lines, keep=(), with_day=True)
    days = readings.where(F.col("day").isNotNull() & F.col("value").isNotNull()).select("did", "day")
    per_day = days.distinct()
    per_id = per_day.groupBy("did").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("active_days")
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_id.select(
        "did", "first_day", "last_day", "active_days", (span - F.col("active_days")).cast("bigint").alias("missing_days")
    )


def iso_dated(readings: DataFrame) -> DataFrame:
    """Readings whose date is a real ISO day, with ``day`` as DATE."""
    return readings.withColumn("day", iso_day(F.col("date"))).where(F.col("day").isNotNull())
