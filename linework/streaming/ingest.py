"""Continuous ingest of landing reading files into a clean readings table and a quarantine.

Every landed row is checked for too few fields (short) and an invalid value (bad_value). Rejected rows
are appended to the quarantine with their reason. Clean rows are stored once per (file,
line_no), at their first landing:

* within a micro-batch, copies of a position keep the earliest landing. Few lines have copies, so the lines of
  each file are first counted in blocks of 64, with one bit per line: only blocks with more rows than bits hold
  copies, and only their rows are shuffled and compared one by one;
* a file seen in an earlier batch (a re-send) is checked line by line against the stored clean
  rows of that file only. Clean rows are stored per batch, in buckets by a hash of the file name,
  and the names of each batch's files are stored too. So only the folders of batches and buckets
  that can hold a re-sent file are read, however much is stored.

Batches commit under their batch id, so replays after a restart are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.plans.quality import split_quarantine
from linework.session import materialize
from linework.sources.versioned import VersionedStore
from linework.streaming.landing import landing_stream, run_batches

CLEAN_SCHEMA = "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, did INT, date STRING, value DOUBLE"
STORED_CLEAN_SCHEMA = CLEAN_SCHEMA + ", bucket INT, v INT"
QUARANTINE_SCHEMA = "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, line STRING, reason STRING"

# File names with the batch that brought them; ``v`` is the batch's folder.
FILES_SCHEMA = "file STRING, v INT"

# Number of file-name buckets of the stored clean table.
FILE_BUCKETS = 64


def file_bucket(column: str = "file") -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(FILE_BUCKETS)).cast("int")


def line_block() -> F.Column:
    """The number of a line's run of 64 lines in its file."""
    return F.shiftright("line_no", 6)


def count_blocks(positions: DataFrame) -> DataFrame:
    """Rows per file and block of 64 lines, with one bit for each line that occurs."""
    bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    return positions.groupBy("file", line_block().alias("block")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits"))


def blocks_with_copies(counted: DataFrame) -> DataFrame:
    """A hash for each block in which some line occurs more than once.

    Another block may have the same hash; its rows are then compared too, which loses nothing.
    """
    total = counted.groupBy("file", "block").agg(F.sum("n").alias("n"), F.bit_or("bits").alias("bits"))
    copied = total.where(F.col("n") > F.coalesce(F.bit_count("bits"), F.lit(0)))
    return copied.select(F.xxhash64("file", "block").alias("block_hash")).distinct()


def first_landings(batch: DataFrame, counted: DataFrame, stored: DataFrame) -> DataFrame:
    """The clean rows of ``batch`` at positions that ``stored`` lacks, each position once at its first landing.

    ``counted`` is what :func:`count_blocks` gives for ``batch``.
    """
    position = ["file", "line_no"]
    copied = sized_broadcast(materialize(blocks_with_copies(counted.unionByName(count_blocks(stored)))))
    lines = batch.withColumn("block_hash", F.xxhash64("file", line_block()))
    single, _ = split_quarantine(lines.join(copied, "block_hash", "left_anti"), check_dates=False)
    several, _ = split_quarantine(lines.join(copied, "block_hash", "left_semi"), check_dates=False)
    first = several.groupBy(*position).agg(F.min_by(F.struct("landed", "did", "date", "value"), "landed").alias("_r"))
    new = first.select(*position, "_r.*").join(stored.select(*position), position, "left_anti")
    return single.drop("day").unionByName(new)


def ingest_step(batch: DataFrame, store: VersionedStore, batch_id: int) -> None:
    # The batch is read anew for each use: that costs less than keeping a copy of every line.
    _, rejected = split_quarantine(batch, check_dates=False)
    counted = materialize(count_blocks(batch))
    batch_files = counted.select("file").distinct()
    earlier = store.read_appended("files", FILES_SCHEMA).join(sized_broadcast(batch_files), "file", "left_semi")
    resent = materialize(earlier.withColumn("bucket", file_bucket()))
    folders = resent.select("v", "bucket").distinct().collect()  # of earlier batches that held one of these files
    stored = store.read_appended("clean", STORED_CLEAN_SCHEMA).where(
        F.col("v").isin({r["v"] for r in folders}) & F.col("bucket").isin({r["bucket"] for r in folders})
    )
    stored_resent = stored.join(sized_broadcast(resent.select("file").distinct()), "file", "left_semi")
    store.commit(
        batch_id,
        append={
            "clean": first_landings(batch, counted, stored_resent).withColumn("bucket", file_bucket()).hint("rebalance", "bucket"),
            "quarantine": rejected,
            "files": batch_files,
        },
        partition_by={"clean": ["bucket"]},
    )


def run_ingest(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
               files_per_trigger: int | None = None) -> VersionedStore:
    store = VersionedStore(spark, state_dir)
    run_batches(landing_stream(spark, landing_dir, files_per_trigger), store, checkpoint_dir, ingest_step)
    return store


def clean_readings(store: VersionedStore) -> DataFrame:
    return store.read_appended("clean", CLEAN_SCHEMA)


def quarantined(store: VersionedStore) -> DataFrame:
    return store.read_appended("quarantine", QUARANTINE_SCHEMA)
