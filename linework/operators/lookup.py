"""Joins of fact rows to a dimension, with a measured decision to broadcast.

A dimension is broadcast only after its size has been measured and found under
``spark.sql.autoBroadcastJoinThreshold`` (or an explicit limit). Beyond that the join
shuffles both sides on the key; adaptive execution then splits skewed fact partitions for
inner and left joins. Dimensions are de-duplicated first, so a join never multiplies facts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; negative means never broadcast."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b").strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"cannot read spark.sql.autoBroadcastJoinThreshold={raw!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: bytes of strings and of nested values as JSON, plus 8 per value and row."""
    terms = [F.lit(8)]
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            terms.append(F.coalesce(F.octet_length(f.name), F.lit(0)) + 8)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            terms.append(F.coalesce(F.octet_length(F.to_json(f.name)), F.lit(0)) + 8)
        else:
            terms.append(F.lit(8))
    total = df.select(sum(terms[1:], terms[0]).cast("bigint").alias("b")).agg(F.sum("b")).first()[0]
    return int(total or 0)


def sized_broadcast(dim: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when its measured size is within the limit, else ``dim``.

    Measuring runs ``dim``; when it is an aggregate over a large input, store it first
    (``linework.session.materialize``) so the join does not compute it a second time.
    """
    limit = broadcast_limit(dim.sparkSession) if limit_bytes is None else limit_bytes
    if limit < 0:
        return dim
    return F.broadcast(dim) if measured_bytes(dim) <= limit else dim


def join_broadcast_inner(fact: DataFrame, dim: DataFrame, on: str | list[str],
                         limit_bytes: int | None = None) -> DataFrame:
    """Inner equi-join of facts to a de-duplicated dimension; unmatched rows on either side vanish."""
    return fact.join(sized_broadcast(dim, limit_bytes), on, "inner")


def join_left_outer(fact: DataFrame, dim: DataFrame, on: str | list[str],
                    limit_bytes: int | None = None) -> DataFrame:
    """Every fact row, with dimension columns where the key matches and nulls elsewhere."""
    return fact.join(sized_broadcast(dim, limit_bytes), on, "left")


def join_full_outer(fact: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Every key from either side. Spark runs it as a shuffle join, so aggregate the facts by
    key beforehand: then no key can hold more than one fact row and skew cannot build up."""
    return fact.join(dim, on, "full")
