"""Line tables: raw text files stored one row per line, with their position.

A data folder holds one Parquet table per source, named ``<table>.parquet``:

* ``dept_file`` (line_no, line): the department list, comma-separated;
* ``emp_file`` (file, line_no, line): employee export files, comma-separated;
* ``device_file`` (line_no, line): the device registry, whitespace-separated;
* ``reading_file`` (file, line_no, landed, line): device readings, whitespace-separated.

Only the columns a job uses are read; Parquet column pruning keeps the scan narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("dept_file", "emp_file", "device_file", "reading_file")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def dept_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept_file").select("line_no", "line")


def emp_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_file").select("file", "line_no", "line")


def device_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_file").select("line_no", "line")


def reading_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_file").select("file", "line_no", "landed", "line")
