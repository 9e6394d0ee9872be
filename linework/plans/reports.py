"""Written reports: the text files the report jobs produce, and tables stored for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.plans import quality, salary
from linework.plans.devices import DEVICE_SQL_PREFIX, daily_avg_by_type, undated_total_by_type, with_type
from linework.plans.salary import SALARY_SQL_PREFIX, dept_salary_total
from linework.sources.partitioned import READING_DAY_COLUMNS, read_by_day, readings_by_day, write_by_day
from linework.sources.report import read_report, read_report_lines, write_report

SALARY_REPORT_SCHEMA = [("dname", "string"), ("total_salary", "bigint")]

# The salary report's text lines with their positions (DuckDB SQL over the line tables).
SALARY_REPORT_LINES_SQL = SALARY_SQL_PREFIX + """
SELECT ROW_NUMBER() OVER (ORDER BY dname) AS pos, dname || chr(9) || CAST(SUM(salary) AS VARCHAR) AS line
FROM counted GROUP BY dname
"""

# Daily means of April 2025 (DuckDB SQL over the line tables).
DAILY_AVG_FOR_APRIL_SQL = DEVICE_SQL_PREFIX + """
SELECT r.day, COALESCE(d.type, '') AS type, COUNT(*) AS readings, AVG(r.value) AS avg_value
FROM rd r LEFT JOIN reg d ON r.did = d.id
WHERE r.value IS NOT NULL AND r.day BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' GROUP BY 1, 2
"""


def daily_avg_report_lines(device_lines: DataFrame, reading_lines: DataFrame, out_path: str) -> DataFrame:
    """Write the daily means report to the new folder ``out_path`` and return its lines as a reader sees them:
    (pos, line) with line = date TAB type TAB mean."""
    write_report(daily_avg_by_type(device_lines, reading_lines), out_path)
    spark = device_lines.sparkSession
    return read_report_lines(spark, out_path)


def salary_report_lines(emp_lines: DataFrame, dept_lines: DataFrame, out_path: str) -> DataFrame:
    """Write the salary report to the new folder ``out_path`` and return its lines: (pos, line)."""
    write_report(dept_salary_total(emp_lines, dept_lines), out_path)
    return read_report_lines(emp_lines.sparkSession, out_path)


def undated_report_lines(device_lines: DataFrame, reading_lines: DataFrame, out_path: str) -> DataFrame:
    """Write the undated totals report to the new folder ``out_path`` and return its lines."""
    write_report(undated_total_by_type(device_lines, reading_lines), out_path)
    return read_report_lines(device_lines.sparkSession, out_path)


def report_readback(emp_lines: DataFrame, dept_lines: DataFrame, out_path: str) -> DataFrame:
    """Write the salary report to the new folder ``out_path`` and read it back as (pos, dname, total_salary)."""
    write_report(dept_salary_total(emp_lines, dept_lines), out_path)
    return read_report(emp_lines.sparkSession, out_path, SALARY_REPORT_SCHEMA)


def reading_table_by_day(reading_lines: DataFrame, table_path: str) -> DataFrame:
    """Store parsed readings partitioned by day at ``table_path`` and return the stored table."""
    write_by_day(readings_by_day(reading_lines), table_path)
    return read_by_day(reading_lines.sparkSession, table_path)


def daily_avg_for_days(device_lines: DataFrame, table_path: str, first: str, last: str) -> DataFrame:
    """Count and mean of valid readings per (day, type) for the days ``first`` to ``last``, both included.

    Reads only the folders of those days from the table at ``table_path`` that ``reading_table_by_day`` writes.
    """
    days = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    stored = read_by_day(device_lines.sparkSession, table_path).where(days & F.col("value").isNotNull())
    return with_type(stored.select("day", "did", "value"), device_lines, "").groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value")
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to the new folder ``path`` and return the stored table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reading_quarantine(reading_lines: DataFrame, quarantine_path: str, table_path: str) -> DataFrame:
    """Write rejected reading rows, with one reason each, to the new folder ``quarantine_path`` and the clean
    readings to the day-partitioned table at ``table_path``. Returns the stored rejected rows."""
    clean, rejected = quality.split_quarantine(reading_lines)
    write_by_day(clean.select(*READING_DAY_COLUMNS), table_path)
    return store(rejected, quarantine_path)


def emp_quarantine(emp_lines: DataFrame, dept_lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the employee lines that the salary report leaves out, with the reason, to the new folder
    ``quarantine_path`` and return them as stored."""
    return store(salary.emp_quarantine(emp_lines, dept_lines), quarantine_path)


def reading_lines_deduped(reading_lines: DataFrame, table_path: str) -> DataFrame:
    """Write each file line once, at its first landing, to the new table ``table_path`` and return that table."""
    return store(quality.reading_lines_deduped(reading_lines), table_path)
