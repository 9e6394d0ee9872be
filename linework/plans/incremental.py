"""Incremental batch jobs: merge newly delivered lines into stored tables.

Each job reads its state from a :class:`~linework.sources.versioned.VersionedStore`, merges only
what is new, and commits the next version. Re-running a job over input it has already merged
changes nothing, and a run that stops before its commit leaves the previous state in place, so
restarts neither lose nor double-count data. Merges are aggregations over the small stored
table plus the new partial aggregates, never a re-scan of earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.lookup import sized_broadcast
from linework.operators.order import order_columns
from linework.operators.records import device_records
from linework.plans.readings import dated_typed
from linework.plans.salary import counted_lines
from linework.sources.versioned import VersionedStore

SALARY_REPORT_SCHEMA = "dname STRING, total_salary BIGINT"
FILES_SCHEMA = "file STRING"
DEVICE_TABLE_SCHEMA = "id INT, type STRING, first_line_no BIGINT, last_line_no BIGINT"
DAILY_SUMS_SCHEMA = "date STRING, type STRING, readings BIGINT, total DOUBLE"
ARRIVALS_SCHEMA = "file STRING, landed TIMESTAMP_NTZ"


def update_salary_report(emp_lines: DataFrame, dept_lines: DataFrame, store: VersionedStore) -> int:
    """Add the counted lines of export files not processed before; returns the state version.

    A file is processed as a whole: once recorded, later deliveries of the same file name are
    ignored, even after a restart.
    """
    version = store.last_version()
    done = store.read_appended("files", FILES_SCHEMA)
    fresh = emp_lines.join(sized_broadcast(done), "file", "left_anti")
    new_files = fresh.select("file").distinct()
    if new_files.isEmpty():
        return version
    totals = counted_lines(fresh, dept_lines).groupBy("dname").agg(F.sum("salary").alias("total_salary"))
    report = (
        store.read("report", SALARY_REPORT_SCHEMA)
        .unionByName(totals)
        .groupBy("dname")
        .agg(F.sum("total_salary").cast("bigint").alias("total_salary"))
    )
    store.commit(version + 1, replace={"report": report}, append={"files": new_files})
    return version + 1


def salary_report(store: VersionedStore) -> DataFrame:
    """The stored salary report, by name ascending."""
    return store.read("report", SALARY_REPORT_SCHEMA).orderBy(*order_columns([("dname", "asc")]))


def merge_registry_lines(device_lines: DataFrame, store: VersionedStore) -> int:
    """Merge a batch of registry lines into the device table keyed by id.

    New ids are inserted; for known ids the type of the later line wins and the first and last
    valid line numbers widen. Merging the same batch again changes nothing.
    """
    version = store.last_version()
    batch = device_records(device_lines).groupBy("id").agg(
        F.max_by("type", "line_no").alias("type"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    merged = (
        store.read("devices", DEVICE_TABLE_SCHEMA)
        .unionByName(batch)
        .groupBy("id")
        .agg(
            F.max_by("type", "last_line_no").alias("type"),
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )
    )
    store.commit(version + 1, replace={"devices": merged})
    return version + 1


def device_table(store: VersionedStore) -> DataFrame:
    """The merged device table."""
    return store.read("devices", DEVICE_TABLE_SCHEMA)


def merge_reading_arrivals(reading_lines: DataFrame, device_lines: DataFrame, store: VersionedStore) -> int:
    """Merge reading arrivals, one per (file, landed), into stored (date, type) sums and counts.

    Arrivals already applied are skipped; a re-sent file has a new landing time and counts again.
    """
    version = store.last_version()
    applied = store.read_appended("arrivals", ARRIVALS_SCHEMA)
    fresh = reading_lines.join(sized_broadcast(applied), ["file", "landed"], "left_anti")
    arrivals = fresh.select("file", "landed").distinct()
    if arrivals.isEmpty():
        return version
    sums = dated_typed(device_lines, fresh).groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total")
    )
    merged = (
        store.read("sums", DAILY_SUMS_SCHEMA)
        .unionByName(sums)
        .groupBy("date", "type")
        .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
    )
    store.commit(version + 1, replace={"sums": merged}, append={"arrivals": arrivals})
    return version + 1


def daily_avg_table(store: VersionedStore) -> DataFrame:
    """(date, type, readings, avg_value) from the stored sums and counts."""
    sums = store.read("sums", DAILY_SUMS_SCHEMA)
    return sums.select("date", "type", "readings", (F.col("total") / F.col("readings")).alias("avg_value"))
