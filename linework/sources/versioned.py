"""Tables committed together under increasing version numbers, for incremental jobs.

A commit writes each table into a fresh ``<name>/v=<version>/attempt=<token>`` folder and then
appends (version, attempt) to ``_log``. Readers only see attempts present in the log, so a run
that stops half-way leaves the previous state intact, and re-running a version writes a new
attempt next to the abandoned one instead of deleting anything. Two kinds of table exist:

* *replaced* tables hold the whole current state and are rewritten by every commit;
* *appended* tables add one folder per commit; their content is the union of committed folders.

Both are plain Parquet folders that any Spark job can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version BIGINT, attempt STRING"


def no_such_path(error: AnalysisException) -> bool:
    """Nothing was stored yet; any other error must not pass for an empty state."""
    return error.getCondition() == "PATH_NOT_FOUND"


class VersionedStore:
    """State of an incremental job under ``root`` (a folder shared by the cluster).

    A store has one writer at a time (one job or one streaming query); it remembers its last
    commit instead of re-reading the log for every table it reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known_last: tuple[int, str | None] | None = None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._path("_log"))
        except AnalysisException as error:
            if not no_such_path(error):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _last(self) -> tuple[int, str | None]:
        if self._known_last is None:
            row = self._log().agg(F.max_by("attempt", "version").alias("a"), F.max("version").alias("v")).first()
            self._known_last = (-1, None) if row["v"] is None else (int(row["v"]), row["a"])
        return self._known_last

    def last_version(self) -> int:
        """The highest committed version, or -1 before the first commit."""
        return self._last()[0]

    def read(self, name: str, schema: str) -> DataFrame:
        """A replaced table as of the last commit; empty before any."""
        version, attempt = self._last()
        if version < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self._path(name)}/v={version}/attempt={attempt}")

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """All committed folders of an appended table."""
        empty = self.spark.createDataFrame([], schema)
        if self.last_version() < 0:
            return empty
        try:
            stored = self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if not no_such_path(error):
                raise
            return empty
        committed = self._log().select(F.col("version").cast("int").alias("v"), "attempt")
        columns = [c.split()[0] for c in schema.split(",")]
        return stored.join(committed, ["v", "attempt"], "left_semi").select(*columns)

    def commit(self, version: int, replace: Mapping[str, DataFrame] | None = None,
               append: Mapping[str, DataFrame] | None = None,
               partition_by: Mapping[str, list[str]] | None = None) -> None:
        """Write every table for ``version`` into a new attempt, then record it as committed.

        ``partition_by`` names partition columns per table, so readers can prune folders. Other
        tables are rebalanced, so adaptive execution writes a small state table as one file
        and a large one in advisory-size parts; the number of files then follows the data, not
        the shuffle partition count of each micro-batch.
        """
        attempt = "a" + uuid.uuid4().hex[:12]
        for name, df in {**(replace or {}), **(append or {})}.items():
            if partition_by and name in partition_by:
                writer = df.write.mode("errorifexists").partitionBy(*partition_by[name])
            else:
                writer = df.hint("rebalance").write.mode("errorifexists")
            writer.parquet(f"{self._path(name)}/v={version}/attempt={attempt}")
        log = self.spark.createDataFrame([(version, attempt)], LOG_SCHEMA)
        log.write.mode("append").parquet(self._path("_log"))
        self._known_last = (version, attempt)
