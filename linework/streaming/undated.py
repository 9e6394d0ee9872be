"""Undated reading totals per device type, kept current as reading files land.

Spark's own streaming aggregation keeps the running sum per type in its state store, which is
saved in the checkpoint; a restart resumes from it without losing or re-counting files. After
every micro-batch the complete result table is rewritten, including registered types whose
devices sent nothing (total 0.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.operators.records import current_types, reading_records
from linework.sources.versioned import VersionedStore
from linework.streaming.landing import landing_stream

TOTALS_SCHEMA = "type STRING, total_value DOUBLE"


def run_undated_totals(spark: SparkSession, landing_dir: str, device_lines: DataFrame, state_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None, low: int = 0, high: int = 1000,
                       default: str = "unknown", state_partitions: int = 8) -> VersionedStore:
    """Process every landed file; the store's ``totals`` table holds the current result.

    The running sums have one row per device type, so the state store needs only a few
    partitions (``state_partitions``); Spark fixes that number in the checkpoint on the first
    run, so it is set when the query starts and the session's setting is restored afterwards.
    """
    store = VersionedStore(spark, state_dir)
    devices = current_types(device_lines).where((F.col("id") > low) & (F.col("id") < high))
    devices = devices.withColumnRenamed("id", "did")
    idle = devices.select("type").distinct().withColumn("total_value", F.lit(0.0))
    readings = reading_records(landing_stream(spark, landing_dir, files_per_trigger), keep=())
    undated = readings.where((F.col("did") > low) & (F.col("did") < high) & F.col("date").isNull())
    typed = undated.join(sized_broadcast(devices), "did", "left").select(
        F.coalesce(F.col("type"), F.lit(default)).alias("type"), "value"
    )
    running = typed.groupBy("type").agg(F.sum("value").alias("total_value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = (
            batch.select("type", F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value"))
            .unionByName(idle)
            .groupBy("type")
            .agg(F.sum("total_value").alias("total_value"))
        )
        store.commit(batch_id, replace={"totals": result})

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (
            running.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return store


def undated_totals(store: VersionedStore) -> DataFrame:
    """The current totals, by type descending."""
    return store.read("totals", TOTALS_SCHEMA).orderBy(F.desc("type"))
