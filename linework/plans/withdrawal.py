"""Stored daily means from which everything that landed on one day can be taken back."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.plans.devices import DEVICE_SQL_PREFIX, with_type
from linework.plans.readings import valid_readings
from linework.sources.versioned import VersionedStore

SUMS_SCHEMA = "landed_day DATE, date STRING, type STRING, readings BIGINT, total DOUBLE"

# Daily means over everything but what landed on the last landing day.
WITHDRAW_LANDING_DAY_SQL = DEVICE_SQL_PREFIX + """
SELECT r.date, COALESCE(d.type, '') AS type, COUNT(*) AS readings, AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.date IS NOT NULL AND r.value IS NOT NULL
  AND CAST(r.landed AS DATE) < (SELECT CAST(MAX(landed) AS DATE) FROM reading_file)
GROUP BY 1, 2
"""


def store_landing_days(reading_lines: DataFrame, device_lines: DataFrame, store: VersionedStore) -> None:
    """Store sums per landing day, date and type. ``reading_lines`` holds whole landing days; a day delivered
    again takes the place of what is stored for it."""
    readings = valid_readings(reading_lines, keep=("landed",)).where(F.col("date").isNotNull())
    sums = with_type(readings, device_lines).groupBy(F.to_date("landed").alias("landed_day"), "date", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"))
    days = reading_lines.select(F.to_date("landed").alias("landed_day")).distinct()  # one row per day
    kept = store.read("sums", SUMS_SCHEMA).join(F.broadcast(days), "landed_day", "left_anti")
    store.commit(store.last_version() + 1, replace={"sums": kept.unionByName(sums)})


def withdraw_landing_day(day: datetime.date, store: VersionedStore) -> None:
    """Take back all readings that landed on ``day``; only the stored sums are read. Doing it twice changes nothing."""
    kept = store.read("sums", SUMS_SCHEMA).where(F.col("landed_day") != F.lit(day))
    store.commit(store.last_version() + 1, replace={"sums": kept})


def stored_daily_means(store: VersionedStore) -> DataFrame:
    """date, type, readings and avg_value over all landing days that are stored."""
    sums = store.read("sums", SUMS_SCHEMA).groupBy("date", "type").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"))
    return sums.select("date", "type", "readings", (F.col("total") / F.col("readings")).alias("avg_value"))
