"""Reproducible Bernoulli sampling, stratified by a column.

Each row is kept when a hash of (seed, row key) maps below its stratum's fraction. The
decision depends only on the row, not on partitioning or task order, so the same seed over
the same input gives the same sample on any cluster, and each stratum is sampled
independently with its own fraction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_hash(seed: int, *cols: str) -> Column:
    """A value in [0, 1) from a 64-bit hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    df: DataFrame,
    stratum: Column,
    key: str,
    fraction: float,
    seed: int = 42,
    fractions: Mapping[object, float] | None = None,
) -> DataFrame:
    """Keep each row with probability ``fractions.get(stratum, fraction)``."""
    p = F.lit(fraction)
    for value, f in (fractions or {}).items():
        p = F.when(stratum == F.lit(value), F.lit(f)).otherwise(p)
    return df.filter(uniform_hash(seed, key) < p)
