"""First appearance of each device id in the landing readings, with alerts for unknown ids.

Spark's state remembers which ids were seen, so each id is written once, when it first appears. Files land in time
order, so that row is final.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linework.operators.lookup import join_left_outer
from linework.operators.records import current_types, reading_records
from linework.session import materialize
from linework.streaming.landing import from_micros, landing_stream, read_output, run_to_folder, to_micros

SEEN_SCHEMA = "did INT, first_landed TIMESTAMP_NTZ, first_file STRING, registered BOOLEAN"
FIRST_SCHEMA = "did INT, landed BIGINT, file STRING"


def earliest(rows: pd.DataFrame) -> pd.DataFrame:
    """The first row per device, by landing time and then by file name."""
    return rows.sort_values(["landed", "file"]).drop_duplicates("did")


def first_sightings(lines: DataFrame, device_lines: DataFrame) -> DataFrame:
    """One row per device id of a stream of lines, when the id first appears. ``registered`` tells whether the registry
    had it when the stream was started."""

    def combine(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A device may send a third of all lines: few of them leave the task.
        return map(earliest, batches)

    def once(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            state.update((True,))
            yield earliest(pd.concat(map(earliest, batches)))

    known = materialize(current_types(device_lines).select(F.col("id").alias("did"), F.lit(True).alias("known")))
    readings = reading_records(lines, keep=("landed", "file")).select("did", to_micros("landed").alias("landed"), "file")
    firsts = readings.where("did IS NOT NULL").mapInPandas(combine, FIRST_SCHEMA).groupBy("did").applyInPandasWithState(
        once, FIRST_SCHEMA, "seen BOOLEAN", "append", GroupStateTimeout.NoTimeout)
    return join_left_outer(firsts, known, "did").select(
        "did", from_micros("landed").alias("first_landed"), F.col("file").alias("first_file"),
        F.coalesce("known", F.lit(False)).alias("registered"))


def run_first_seen(spark: SparkSession, landing_dir: str, device_lines: DataFrame, output_dir: str,
                   checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Follow the landings and return what :func:`first_seen` finds in ``output_dir`` afterwards."""
    lines = landing_stream(spark, landing_dir, files_per_trigger)
    run_to_folder(first_sightings(lines, device_lines), output_dir, checkpoint_dir)
    return first_seen(spark, output_dir)


def first_seen(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_output(spark, output_dir, SEEN_SCHEMA)


def unregistered_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One alert per id that had no registry line when it first appeared."""
    return first_seen(spark, output_dir).where(~F.col("registered")).drop("registered")
