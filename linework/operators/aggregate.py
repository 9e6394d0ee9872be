"""Grouped aggregations used by the reports, as reusable operators.

All of them are plain ``groupBy`` aggregations, which Spark splits into a map-side partial
step and a final step, so a key holding a third of all rows sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agg_sum_long(df: DataFrame, keys: Sequence[str], column: str, into: str = "total") -> DataFrame:
    """64-bit integer sum of ``column`` per key; overflow raises instead of wrapping."""
    return df.groupBy(*keys).agg(F.sum(F.col(column).cast("bigint")).cast("bigint").alias(into))


def agg_sum_two_level(df: DataFrame, inner_keys: Sequence[str], outer_keys: Sequence[str], column: str,
                      into: str = "total", attach: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Sum per inner key (for example per device), then per outer key (for example per type).

    ``attach`` adds the outer keys to the sums per inner key, for example by a join with a lookup table; without it
    ``df`` has them already. A group whose values are all null still appears, with 0.0.
    """
    keys = [*inner_keys, *([] if attach else outer_keys)]
    inner = df.groupBy(*keys).agg(F.sum(column).alias("_inner"))
    inner = attach(inner) if attach else inner
    return inner.groupBy(*outer_keys).agg(F.coalesce(F.sum("_inner"), F.lit(0.0)).alias(into))


def agg_avg_composite_key(df: DataFrame, keys: Sequence[str], column: str, into: str = "avg_value") -> DataFrame:
    """Mean of ``column`` over all rows of each composite key (not a mean of sub-group means)."""
    return df.groupBy(*keys).agg(F.avg(column).alias(into))
