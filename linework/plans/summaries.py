"""Small mergeable summaries of the readings per day and type, and what they answer for any range of days.

A summary holds the count and sum of the values, a quantile sketch of them and a distinct-count sketch of the
devices. Newly landed readings only add summaries; a question merges those of its days and reads no reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.plans.devices import DEVICE_SQL_PREFIX
from linework.plans.incremental import ARRIVALS_SCHEMA
from linework.plans.readings import iso_typed
from linework.sources.versioned import VersionedStore

SUMMARIES_SCHEMA = "day DATE, type STRING, readings BIGINT, total DOUBLE, quantiles BINARY, devices BINARY"
#: Size of the quantile sketches: ranks are off by well under one percent.
SKETCH_K = 1000

# Readings, their mean and the exact number of devices per week and type.
EXACT_WEEKLY_STATS_SQL = DEVICE_SQL_PREFIX + """
SELECT CAST(date_trunc('week', r.day) AS DATE) AS week, COALESCE(d.type, '') AS type, COUNT(*) AS readings,
       AVG(r.value) AS avg_value, COUNT(DISTINCT r.did) AS devices, list(r.value ORDER BY r.value) AS ordered_values
FROM rd r LEFT JOIN reg d ON r.did = d.id WHERE r.day IS NOT NULL AND r.value IS NOT NULL GROUP BY 1, 2
"""


def week_of(day: Column) -> Column:
    """The Monday of a day's week."""
    return F.trunc(day, "week")


def add_readings(reading_lines: DataFrame, device_lines: DataFrame, store: VersionedStore) -> int:
    """Add the summaries of reading files not added before, one arrival per (file, landed); returns the version."""
    version = store.last_version()
    fresh = reading_lines.join(sized_broadcast(store.read_appended("arrivals", ARRIVALS_SCHEMA)), ["file", "landed"], "left_anti")
    arrivals = fresh.select("file", "landed").distinct()
    if arrivals.isEmpty():
        return version
    summaries = iso_typed(device_lines, fresh).groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("quantiles"), F.hll_sketch_agg("did").alias("devices"))
    store.commit(version + 1, append={"summaries": summaries, "arrivals": arrivals})
    return version + 1


def range_stats(store: VersionedStore, period: Column, name: str = "period") -> DataFrame:
    """Statistics per ``period`` (an expression of ``day``) and type: readings, avg_value, p50, p90 and devices.

    Counts and means are exact; percentiles are values that occur, at most one percent of the ranks off; the
    number of devices is an estimate within a few percent.
    """
    merged = store.read_appended("summaries", SUMMARIES_SCHEMA).groupBy(period.alias(name), "type").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"),
        F.kll_merge_agg_double("quantiles", F.lit(SKETCH_K)).alias("quantiles"), F.hll_union_agg("devices").alias("devices"))
    at = lambda rank: F.kll_sketch_get_quantile_double("quantiles", F.lit(rank))
    return merged.select(name, "type", "readings", (F.col("total") / F.col("readings")).alias("avg_value"),
                         at(0.5).alias("p50"), at(0.9).alias("p90"), F.hll_sketch_estimate("devices").alias("devices"))
