"""De-duplication of dimension rows by key, keeping the first or the last row in file order.

Both are ordinary aggregations (``min_by`` / ``max_by`` over the position), so Spark combines
them map-side before the shuffle and a key repeated on many lines costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str] | None, agg) -> DataFrame:
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(agg(F.struct(*values), F.col(order_col)).alias("_kept")).select(*keys, "_kept.*")


def dedup_first_wins(df: DataFrame, keys: Sequence[str], order_col: str,
                     values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the smallest ``order_col``."""
    return _pick(df, keys, order_col, values, F.min_by)


def dedup_last_wins(df: DataFrame, keys: Sequence[str], order_col: str,
                    values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the largest ``order_col``."""
    return _pick(df, keys, order_col, values, F.max_by)
