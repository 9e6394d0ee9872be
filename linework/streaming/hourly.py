"""Reading lines per landing hour and device type, as hourly tumbling windows.

Files land in time order, so an hour is complete once a line landed at or after its end. Spark's state holds the hours
that are still open; each is written once, when complete. The latest hour is counted from its landing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.records import reading_records
from linework.plans.devices import join_types, prepared_types
from linework.streaming.landing import (LANDING_SCHEMA, from_micros, landing_stream, read_output, run_to_folder,
                                        to_micros)

HOURS_SCHEMA = "window_start TIMESTAMP_NTZ, type STRING, rows BIGINT, valid BIGINT, undated BIGINT"
HOUR = 3_600_000_000  # microseconds


def count_by_hour(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Lines, valid values and undated readings per hour and type of a table or a stream of lines."""
    timed = lines.withColumn("clock", F.timestamp_micros(to_micros("landed"))).withWatermark("clock", "0 seconds")
    rows = join_types(reading_records(timed, keep=("clock",)), types, "")
    counts = rows.groupBy(F.window("clock", "1 hour").alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("valid"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
    )
    return counts.select(from_micros("unix_micros(hour.start)").alias("window_start"), "type", "rows", "valid", "undated")


def run_hourly_counts(spark: SparkSession, landing_dir: str, device_lines: DataFrame, output_dir: str,
                      checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Follow the landings and return every hour so far, the latest included."""
    types = prepared_types(device_lines)
    run_to_folder(count_by_hour(landing_stream(spark, landing_dir, files_per_trigger), types), output_dir, checkpoint_dir)
    landed = spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)
    latest = landed.agg(F.max("landed").alias("time")).select(to_micros("time")).first()[0] or 0
    hour = landed.where(F.col("landed") >= from_micros(str(latest - latest % HOUR)))
    return complete_hours(spark, output_dir).unionByName(count_by_hour(hour, types))


def complete_hours(spark: SparkSession, output_dir: str) -> DataFrame:
    """Hours written once complete."""
    return read_output(spark, output_dir, HOURS_SCHEMA)
