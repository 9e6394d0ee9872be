"""Parsing of the four line tables into positional records, and the two lookup dimensions.

Departments and employees are comma-separated; devices and readings are separated by runs of
whitespace. Every parser keeps the row's position so that "first line wins" and "last line
wins" are defined by the file, not by task order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import (
    comma_fields,
    field,
    iso_day,
    lenient_double,
    marker_to_null,
    strict_integer,
    trim_controls,
    whitespace_fields,
)
from linework.operators.clean import filter_min_fields, project_trimmed_fields
from linework.operators.dedup import dedup_first_wins, dedup_last_wins

MIN_FIELDS = 3


def parse_rows(lines: DataFrame, keep: tuple[str, ...] | list[str], fields: Column, typed,
               min_fields: int | None = None) -> DataFrame:
    """One record per line: ``keep`` columns plus the columns ``typed(fields)`` builds.

    With ``min_fields``, lines with fewer fields give no record. The record comes from a lateral
    ``inline`` over a one-element array, so each line is split and typed exactly once: filters
    on the typed columns stay above the generator instead of being pushed below it, where
    Catalyst would repeat the split inside every filter condition.
    """
    parts = lines.select(*keep, fields.alias("_f"))
    record = F.array(F.struct(*typed(F.col("_f"))))
    if min_fields is not None:
        record = F.when(F.size("_f") >= min_fields, record).otherwise(F.array())
    return parts.select(*keep, F.inline(record))


def split_lines(lines: DataFrame, keep: list[str], fields: Column) -> DataFrame:
    """``keep`` columns and the array ``fields`` of each line. The split runs once, whatever is filtered on later."""
    return lines.select(*keep, F.inline(F.array(F.struct(fields.alias("fields")))))


def dept_records(dept_lines: DataFrame) -> DataFrame:
    """Department lines with three or more fields: line_no, deptno, dname, loc (all trimmed), n_fields."""
    rows = filter_min_fields(split_lines(dept_lines, ["line_no"], comma_fields("line")), MIN_FIELDS)
    rows = rows.withColumn("n_fields", F.size("fields"))
    return project_trimmed_fields(rows, {"deptno": 1, "dname": 2, "loc": 3}, keep=["line_no", "n_fields"]).select(
        "line_no", "deptno", "dname", "loc", "n_fields")


def emp_records(emp_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every employee line: empno, ename and sal as written, deptno trimmed, n_fields.

    ``sal`` stays text here: it is typed only for lines whose department matched.
    """
    keep = ["file", "line_no", *(["line"] if keep_line else [])]
    return parse_rows(emp_lines, keep, comma_fields("line"), lambda f: [
        field(f, 1).alias("empno"),
        field(f, 2).alias("ename"),
        field(f, 3).alias("sal"),
        trim_controls(field(f, 4)).alias("deptno"),
        F.size(f).alias("n_fields"),
    ])


def device_records(device_lines: DataFrame) -> DataFrame:
    """Registry lines with three or more fields: line_no, id, type, serial, n_fields."""
    return parse_rows(device_lines, ["line_no"], whitespace_fields("line"), lambda f: [
        strict_integer(field(f, 1), "int", "device id").alias("id"),
        field(f, 2).alias("type"),
        field(f, 3).alias("serial"),
        F.size(f).alias("n_fields"),
    ], MIN_FIELDS)


def reading_records(reading_lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "landed"),
                    with_day: bool = False) -> DataFrame:
    """Readings with three or more fields: did, date (null when undated), value_text and value.

    ``value`` is null when the third field is not a decimal number. ``with_day`` adds ``day``,
    the date as DATE when it is a real ISO day.
    """

    def typed(f: Column) -> list[Column]:
        date = marker_to_null(field(f, 2))
        cols = [
            strict_integer(field(f, 1), "int", "device id").alias("did"),
            date.alias("date"),
            field(f, 3).alias("value_text"),
            lenient_double(field(f, 3)).alias("value"),
        ]
        if with_day:
            cols.append(iso_day(date).alias("day"))
        return cols

    return parse_rows(reading_lines, list(keep), whitespace_fields("line"), typed, MIN_FIELDS)


def departments(dept_lines: DataFrame) -> DataFrame:
    """The department lookup: one row per deptno from its first valid line (deptno, dname, loc, line_no)."""
    return dedup_first_wins(dept_records(dept_lines), ["deptno"], "line_no", ["dname", "loc", "line_no"])


def registry(device_lines: DataFrame) -> DataFrame:
    """Current type per device id from its last valid line: id, type, line_no, lines."""
    recs = device_records(device_lines)
    return recs.groupBy("id").agg(
        F.max_by("type", "line_no").alias("type"),
        F.max("line_no").alias("line_no"),
        F.count(F.lit(1)).alias("lines"),
    )


def current_types(device_lines: DataFrame) -> DataFrame:
    """Just (id, type) of the registry, the shape joins need."""
    return dedup_last_wins(device_records(device_lines), ["id"], "line_no", ["type"])
