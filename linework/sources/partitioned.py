"""Tables partitioned by reading day, rewritten one day at a time.

Parsed readings are stored under ``day=YYYY-MM-DD`` folders, with undated and non-ISO rows in
the default (null) partition, so date-bounded jobs prune folders at planning time. Each delivery
has folders of its own below the table: later deliveries add to a day, and writing a delivery again
replaces only what it wrote to the days in its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.records import reading_records

STORED_SCHEMA = (
    "date STRING, did INT, value DOUBLE, file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, delivery STRING, day DATE"
)
READING_DAY_COLUMNS = ["day", "date", "did", "value", "file", "line_no", "landed"]


def readings_by_day(reading_lines: DataFrame) -> DataFrame:
    """Parsed readings with ``day``, the ISO date as DATE (null when undated or not ISO)."""
    return reading_records(reading_lines, with_day=True).select(*READING_DAY_COLUMNS)


def write_by_day(readings: DataFrame, path: str, delivery: str = "all") -> None:
    """Write the readings of one ``delivery`` partitioned by day, beside those of other deliveries.

    The ``rebalance`` hint lets adaptive execution cut the rows of each day into partitions of
    the advisory size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``): a busy day is
    written by many tasks and a quiet one by few, so file sizes stay even at any scale.
    """
    (
        readings.withColumn("delivery", F.lit(delivery)).hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery", "day")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned table with columns in their stored order; filters on ``day`` skip whole folders."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*READING_DAY_COLUMNS)
