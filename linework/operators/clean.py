"""Row-level cleaning operators: positional projection, field-count guards, range and marker
filters, strict and lenient casts, and default labels for unmatched rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions import (
    NULL_MARKER,
    field,
    lenient_double,
    marker_to_null,
    strict_integer,
    trim_controls,
)


def project_trimmed_fields(df: DataFrame, positions: Mapping[str, int], fields_col: str = "fields",
                           keep: list[str] | None = None) -> DataFrame:
    """Pick fields by 1-based position from an array column, trim them, drop the rest."""
    picked = [trim_controls(field(F.col(fields_col), pos)).alias(name) for name, pos in positions.items()]
    return df.select(*(keep or []), *picked)


def filter_min_fields(df: DataFrame, n: int, on_short: str = "drop", fields_col: str = "fields") -> DataFrame:
    """Keep rows with at least ``n`` fields; ``on_short="fail"`` fails the job on a short row."""
    size = F.size(fields_col)
    if on_short == "drop":
        return df.where(size >= n)
    if on_short == "fail":
        return df.where(
            F.when(size >= n, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"line has fewer than {n} fields: "), F.to_json(fields_col)))
                .cast("boolean")
            )
        )
    raise ValueError("on_short must be 'drop' or 'fail'")


def filter_id_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Keep ``low < column < high``; both bounds are exclusive."""
    return df.where((F.col(column) > low) & (F.col(column) < high))


def filter_null_date(df: DataFrame, column: str, marker: str = NULL_MARKER) -> DataFrame:
    """Keep rows without a date: the missing-date marker, or the null that parsing turned it into."""
    return df.where(marker_to_null(F.col(column), marker).isNull())


def filter_not_null_date(df: DataFrame, column: str, marker: str = NULL_MARKER) -> DataFrame:
    """Keep rows whose date field is present and anything but the missing-date marker."""
    return df.where(marker_to_null(F.col(column), marker).isNotNull())


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose field is exactly empty; a field of spaces is kept."""
    return df.where(F.col(column) != "")


def cast_strict_integer(df: DataFrame, column: str, type_name: str = "int") -> DataFrame:
    """Type a column as int or bigint; one bad value fails the job."""
    return df.withColumn(column, strict_integer(trim_controls(F.col(column)), type_name, column))


def cast_lenient_double(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Type a trimmed column as double; values that are not decimal numbers become null."""
    return df.withColumn(into or column, lenient_double(trim_controls(F.col(column))))


def fill_unmatched_label(df: DataFrame, column: str, default: str) -> DataFrame:
    """Replace nulls left by an outer join with ``default``; a real value equal to it merges."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
