"""Builders for small line tables used by the tests."""

from __future__ import annotations

import datetime

LINE_SCHEMA = "line_no BIGINT, line STRING"
FILE_LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING"
READING_SCHEMA = "file STRING, line_no BIGINT, landed TIMESTAMP_NTZ, line STRING"

LANDED = datetime.datetime(2020, 1, 5, 8, 0, 0)


def single_file(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def export_files(spark, lines, file="hr/export-000001.csv"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], FILE_LINE_SCHEMA)


def reading_files(spark, lines, file="telemetry/g1.txt", landed=LANDED):
    return spark.createDataFrame([(file, i + 1, landed, line) for i, line in enumerate(lines)], READING_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]
