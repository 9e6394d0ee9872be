"""Tagged union: differently shaped inputs in one table, each row marked with its source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged_sources(inputs: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Union by column name, filling missing columns with nulls; duplicates are kept."""
    result = None
    for tag, df in inputs.items():
        tagged = df.select(F.lit(tag).alias(tag_col), *df.columns)
        result = tagged if result is None else result.unionByName(tagged, allowMissingColumns=True)
    if result is None:
        raise ValueError("no inputs to union")
    return result
