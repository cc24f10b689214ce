"""Top-n and top-k-per-group selections.

``top_n`` keeps ``limit`` next to ``orderBy`` so Spark plans a TakeOrderedAndProject (a
bounded heap per task) instead of a full sort. ``top_k_per_group`` compares ``row_number``
with a literal, which lets Spark insert a partial WindowGroupLimit before the shuffle: every
task forwards at most ``k`` rows per group, so even a group holding a third of the table
sends little data to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (ties broken by the caller's keys)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
