"""Reproducible Bernoulli sampling.

Each row is kept when a 64-bit hash of its identifying columns and the seed falls below the
fraction. The decision depends only on the row, so it is the same after a lost task is re-run
or the input is split differently, and a fixed seed repeats the sample. Rows that are equal in
every hashed column share one decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keep_with_probability(columns: Sequence[str], fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of rows, decided by a hash of ``columns`` and ``seed``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_SCALE))
    return bucket < F.lit(int(round(fraction * _SCALE)))


def bernoulli_sample(df: DataFrame, columns: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` each kept independently with probability ``fraction``."""
    return df.where(keep_with_probability(columns, fraction, seed))
