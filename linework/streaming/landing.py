"""The reading landing stream and a runner for per-batch jobs.

Reading files land in a folder as Parquet files of lines: (file, line_no, landed, line), one
file per landing, in landing order. The stream picks them up in modification-time order, a
bounded amount per micro-batch.

Per-batch jobs merge each micro-batch into a :class:`VersionedStore` whose version is the
batch id. Spark's checkpoint records which files each batch id covers; after a restart a batch
is replayed with the same id and files, and the runner skips it if that version is already
committed. Together that stores each landing exactly once.

Jobs whose memory fits Spark's own streaming state write their results with :func:`run_to_folder` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.versioned import VersionedStore, no_such_path

LANDING_SCHEMA = "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, line STRING"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(time: str) -> Column:
    """Microseconds from 1970 to a column of times without zone, whatever the session's time zone."""
    return F.expr(f"CAST(1000000 * CAST(CAST({time} - {EPOCH} AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS BIGINT)")


def from_micros(micros: str) -> Column:
    """The time without zone so many microseconds after 1970."""
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, CAST({micros} AS DECIMAL(18, 0)) / 1000000)")


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None,
                   max_file_age: str = "36500d", bytes_per_trigger: int = 20 << 30) -> DataFrame:
    """Streaming DataFrame of landed lines, about ``bytes_per_trigger`` of landing files per micro-batch.

    ``files_per_trigger`` limits a batch by its number of files instead. Results do not depend on how landings
    are grouped, so batches may be as large as the cluster handles well.

    Files older than the newest one by more than ``max_file_age`` are skipped. The default keeps all
    (Spark's own is seven days); lower it only where late files may be lost.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option(*limit)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def run_batches(stream: DataFrame, store: VersionedStore, checkpoint_dir: str,
                step: Callable[[DataFrame, VersionedStore, int], None], available_now: bool = True) -> None:
    """Run ``step(batch, store, batch_id)`` for every micro-batch not committed before.

    ``step`` must end with ``store.commit(batch_id, ...)``, and keeps what it reads more than once. With ``available_now`` the query
    processes everything that has landed and stops; otherwise it keeps running.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = store.last_version()
        if batch_id < last:  # Spark repeats at most the last batch, so this checkpoint is not the state's
            raise RuntimeError(f"{store.root} already holds batch {last}, but {checkpoint_dir} starts at "
                               f"{batch_id}: use the checkpoint that belongs to this state, or a new state folder")
        if batch_id == last:
            return
        step(batch, store, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def run_to_folder(results: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    """Append the rows of a streaming DataFrame to ``output_dir`` as Parquet, each exactly once, also after a stop."""
    writer = results.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(output_dir)
    if available_now:
        query.awaitTermination()


def read_output(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """What :func:`run_to_folder` has written so far; empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(output_dir)
    except AnalysisException as error:
        if not no_such_path(error):
            raise
        return spark.createDataFrame([], schema)


def read_state(spark: SparkSession, checkpoint_dir: str, schema: str) -> DataFrame:
    """What the only stateful step of a stream remembers since its last batch; empty before the first batch."""
    try:
        return spark.read.format("statestore").load(checkpoint_dir).select("value.*")
    except SparkRuntimeException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], schema)
