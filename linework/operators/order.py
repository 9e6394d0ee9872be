"""Ordering operators: sorts, and 1-based positions in a global order.

Spark sorts with a range-partitioned exchange, so a global order never needs one task. The
position operator keeps that property: it numbers rows inside each sorted partition and adds
the row counts of the partitions before it, which is a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

OrderSpec = Sequence[tuple[str, str]]


def order_columns(order: OrderSpec) -> list[Column]:
    """``[(column, "asc" | "desc"), ...]`` as sort expressions; strings compare by code point."""
    out = []
    for name, direction in order:
        if direction not in ("asc", "desc"):
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
        out.append(F.asc_nulls_first(name) if direction == "asc" else F.desc_nulls_last(name))
    return out


def sort_key_asc(df: DataFrame, column: str) -> DataFrame:
    """Rows in ascending order of ``column``."""
    return df.orderBy(*order_columns([(column, "asc")]))


def sort_key_desc(df: DataFrame, column: str) -> DataFrame:
    """Rows in descending order of ``column``."""
    return df.orderBy(*order_columns([(column, "desc")]))


def sort_mixed_direction(df: DataFrame, order: OrderSpec) -> DataFrame:
    """Rows ordered by several columns, each ascending or descending."""
    return df.orderBy(*order_columns(order))


def with_position(df: DataFrame, order: OrderSpec, name: str = "pos") -> DataFrame:
    """Add ``name`` (BIGINT), the 1-based position of each row in the given global order.

    Ties keep an arbitrary but fixed order. Works without moving all rows to one partition.
    """
    return with_sorted_position(df.orderBy(*order_columns(order)), name)


def with_sorted_position(sorted_df: DataFrame, name: str = "pos") -> DataFrame:
    """Positions for a DataFrame whose partitions are already in global order.

    That holds after ``orderBy`` and for files read back in name order, one split each.
    """
    cols = sorted_df.columns
    tagged = materialize(
        sorted_df.select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    # One row per partition: its row count and first row id; the running total of the
    # counts before it is its offset. Bounded by the partition count, so it broadcasts.
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first_id", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).alias(name)
    )
