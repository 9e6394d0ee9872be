"""The nightly run: three text reports that appear together or not at all.

Each run writes its reports to a new folder and then records that folder with one commit. Readers follow the
last commit, so after a run that failed they still find the reports of the last good one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.order import OrderSpec, sort_mixed_direction
from linework.plans.devices import DAILY_ORDER, DEVICE_SQL_PREFIX, dated_readings, undated_sums
from linework.plans.salary import SALARY_SQL_PREFIX, counted_lines
from linework.session import materialize
from linework.sources.report import read_report_lines, write_report
from linework.sources.versioned import VersionedStore

CONTROL_SCHEMA = "report STRING, lines BIGINT, rows_read BIGINT, rows_counted BIGINT, folder STRING"

# One control row per report (DuckDB SQL over the line tables).
NIGHTLY_REPORTS_SQL = SALARY_SQL_PREFIX + DEVICE_SQL_PREFIX.replace("WITH dev AS", ", dev AS", 1) + """
SELECT 'dept_salary_total' AS report, COUNT(DISTINCT dname) AS lines, (SELECT COUNT(*) FROM emp_file) AS rows_read,
       COUNT(*) AS rows_counted
FROM counted
UNION ALL
SELECT 'undated_total_by_type',
       (SELECT COUNT(DISTINCT COALESCE(reg.type, 'unknown'))
        FROM (SELECT did FROM rd WHERE date IS NULL AND did > 0 AND did < 1000) r
        FULL JOIN (SELECT * FROM reg WHERE id > 0 AND id < 1000) reg ON r.did = reg.id),
       (SELECT COUNT(*) FROM reading_file), COUNT(*)
FROM rd WHERE date IS NULL AND value IS NOT NULL AND did > 0 AND did < 1000
UNION ALL
SELECT 'daily_avg_by_type', COUNT(DISTINCT (date, COALESCE(type, ''))), (SELECT COUNT(*) FROM reading_file), COUNT(*)
FROM rd LEFT JOIN reg ON did = id WHERE date IS NOT NULL AND value IS NOT NULL AND did > 0 AND did < 10
"""


def _write(name: str, groups: DataFrame, order: OrderSpec, rows_read: int, folder: str) -> DataFrame:
    """Write the report made of ``groups``, whose column ``counted`` holds the rows behind each line."""
    groups = materialize(groups)
    write_report(sort_mixed_direction(groups.drop("counted"), order), f"{folder}/{name}")
    return groups.agg(
        F.lit(name).alias("report"), F.count(F.lit(1)).alias("lines"), F.lit(rows_read).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("counted"), F.lit(0)).cast("bigint").alias("rows_counted"), F.lit(folder).alias("folder"),
    )


def run_nightly(emp_lines: DataFrame, dept_lines: DataFrame, device_lines: DataFrame, reading_lines: DataFrame,
                store: VersionedStore) -> DataFrame:
    """Write the salary, undated totals and daily means reports, publish them, and return their control rows.

    A control row tells how many lines the report has, how many input rows were read, and how many of those
    entered a total or mean. Any failure stops the run before the publishing commit.
    """
    folder = f"{store.root}/reports/run-{uuid.uuid4().hex[:12]}"
    employees, readings = emp_lines.count(), reading_lines.count()
    salaries = counted_lines(emp_lines, dept_lines, fail_on_short=True).groupBy("dname").agg(
        F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("counted")
    )
    undated = undated_sums(device_lines, reading_lines, 0, 1000, "unknown").groupBy("type").agg(
        F.sum("total_value").alias("total_value"), F.sum("counted").alias("counted")
    )
    daily = dated_readings(device_lines, reading_lines, 0, 10, "").groupBy("date", "type").agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("counted")
    )
    control = [
        _write("dept_salary_total", salaries, [("dname", "asc")], employees, folder),
        _write("undated_total_by_type", undated, [("type", "desc")], readings, folder),
        _write("daily_avg_by_type", daily, DAILY_ORDER, readings, folder),
    ]
    store.commit(store.last_version() + 1, replace={"control": reduce(DataFrame.unionByName, control)})
    return control_rows(store)


def control_rows(store: VersionedStore) -> DataFrame:
    """The control rows of the last good run."""
    return store.read("control", CONTROL_SCHEMA).drop("folder")


def published_lines(store: VersionedStore, report: str) -> DataFrame:
    """The lines (pos, line) of a report as the last good run published it."""
    row = store.read("control", CONTROL_SCHEMA).where(F.col("report") == report).first()
    if row is None:
        raise LookupError(f"no report {report!r} was published under {store.root}")
    return read_report_lines(store.spark, f"{row['folder']}/{report}")
