"""Import of delivered text files into the line tables that all jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.tables import read_table, table_path
from linework.sources.text import read_text_lines

#: Name of each source and the table that holds its lines.
SOURCES = {"dept": "dept_file", "emp": "emp_file", "device": "device_file", "reading": "reading_file"}


def delivered_name(root: str) -> Column:
    """The name of a file: what a folder ``file=...`` on its path says, else its path under ``root`` without the
    folder that tells when it landed."""
    path = F.try_url_decode("file")
    named = F.regexp_extract(path, r"/file=([^/]+)/", 1)
    below = F.substring_index(path, root.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
    return F.when(named != "", F.try_url_decode(named)).otherwise(F.regexp_replace(below, "^landed=[^/]+/", ""))


def import_text_files(spark: SparkSession, dept: str, emp: str, devices: str, readings: str, out: str) -> None:
    """Store the department list, employee exports, device registry and reading files as line tables in ``out``.

    Each path is a file or folder. Lines are kept as they are, without their line end, and numbered from 1 in each
    file. A re-sent reading file is one of the same name in another ``landed=...`` folder; without such folders a
    reading file landed when it was last changed. Existing tables are refused.
    """
    lines = {
        "dept": read_text_lines(spark, dept).select("line_no", "line"),
        "emp": read_text_lines(spark, emp, name=delivered_name(emp)),
        "device": read_text_lines(spark, devices).select("line_no", "line"),
        "reading": read_text_lines(spark, readings, with_landed=True, name=delivered_name(readings)),
    }
    for source, rows in lines.items():
        rows.write.parquet(table_path(out, SOURCES[source]))


def imported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the four tables in ``data_dir``: source, file, landed (readings only), line_no, line."""
    def lines(source: str, table: str) -> DataFrame:
        rows = read_table(spark, data_dir, table)
        file = F.col("file") if "file" in rows.columns else F.lit(f"{source}.txt")
        landed = F.col("landed") if "landed" in rows.columns else F.lit(None)
        return rows.select(F.lit(source).alias("source"), file.alias("file"), landed.cast("timestamp_ntz").alias("landed"),
                           "line_no", "line")

    return reduce(DataFrame.unionByName, [lines(*item) for item in SOURCES.items()])
