"""Which devices are in use from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.plans.devices import DEVICE_SQL_PREFIX
from linework.plans.readings import iso_typed
from linework.plans.summaries import week_of
from linework.session import materialize

# Active, new, returning and dropped devices per week and type.
WEEKLY_DEVICE_TURNOVER_SQL = DEVICE_SQL_PREFIX + """
, used AS (
  SELECT DISTINCT COALESCE(d.type, '') AS type, r.did, CAST(date_trunc('week', r.day) AS DATE) AS week
  FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.day IS NOT NULL AND r.value IS NOT NULL
), weeks AS (
  SELECT type, CAST(unnest(generate_series(MIN(week)::TIMESTAMP, (SELECT MAX(week) FROM used)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week
  FROM used GROUP BY type
)
SELECT w.week, w.type,
  (SELECT COUNT(*) FROM used u WHERE u.type = w.type AND u.week = w.week) AS active,
  (SELECT COUNT(*) FROM used u WHERE u.type = w.type AND u.week = w.week
     AND NOT EXISTS (SELECT 1 FROM used e WHERE e.did = u.did AND e.week < u.week)) AS new,
  (SELECT COUNT(*) FROM used u WHERE u.type = w.type AND u.week = w.week
     AND EXISTS (SELECT 1 FROM used e WHERE e.did = u.did AND e.week < u.week)
     AND NOT EXISTS (SELECT 1 FROM used e WHERE e.did = u.did AND e.week = u.week - 7)) AS back,
  (SELECT COUNT(*) FROM used u WHERE u.type = w.type AND u.week = w.week - 7
     AND NOT EXISTS (SELECT 1 FROM used e WHERE e.did = u.did AND e.week = u.week + 7)) AS gone
FROM weeks w
"""


def weekly_device_turnover(device_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Per week (its Monday) and type: devices active, new, back after a pause, and gone since the week before.

    A device is active in a week with a valid reading. Each type has a row for every week from its first active one
    to the last of any type, so active is always the week before's plus new and back minus gone.
    """
    used = iso_typed(device_lines, reading_lines).select("type", "did", week_of(F.col("day")).alias("week")).distinct()
    own = Window.partitionBy("did").orderBy("week")  # one row per week
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    used = used.select("type", "week", before.isNull().alias("new"), (before < F.date_sub("week", 7)).alias("back"),
                       (after.isNull() | (after > F.date_add("week", 7))).alias("last"))
    counts = materialize(used.groupBy("type", "week").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("new").alias("new"), F.count_if("back").alias("back"),
        F.count_if("last").alias("leaving")))
    end = counts.agg(F.max("week").alias("end"))  # one row
    weeks = counts.groupBy("type").agg(F.min("week").alias("start")).crossJoin(F.broadcast(end)).select(
        "type", F.explode(F.expr("sequence(start, end, interval 7 days)")).alias("week"))
    gone = counts.select("type", F.date_add("week", 7).alias("week"), F.col("leaving").alias("gone"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return weeks.join(counts, ["type", "week"], "left").join(gone, ["type", "week"], "left").select(
        "week", "type", none("active"), none("new"), none("back"), none("gone"))
