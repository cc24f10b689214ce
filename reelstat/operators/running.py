"""Running totals in a global order without putting a whole partition key in one task.

A window ``partitionBy(run).orderBy(time)`` sorts every row of a run in one task; a run
holding a tenth of the data would then be a tenth of the job on one core. Instead rows are
cut into ordered buckets (for example one second of ``finished_at``):

1. a partial-then-final aggregate gives each (key, bucket) its totals;
2. a window over that much smaller table turns them into the offset of each bucket;
3. a window over (key, bucket) gives running totals inside the bucket, plus the offset.

Step 3 sorts at most one bucket per task, so the widest task is bounded by the bucket width
rather than by the size of the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def bucket_offsets(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Per (keys, bucket): totals of ``values`` and the sum of all earlier buckets."""
    totals = df.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *keys,
        BUCKET,
        *[F.col(f"_t_{n}") for n in values],
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that value over rows of the same
    ``keys`` in ``order_by`` order, current row included.

    ``bucket`` must not decrease along ``order_by`` within a key (for example a truncation of
    the leading order column); rows with equal ``bucket`` are ranked by ``order_by``.
    """
    rows = df.withColumn(BUCKET, bucket)
    offsets = bucket_offsets(rows, keys, values)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(offsets.select(*keys, BUCKET, *[f"_o_{n}" for n in values]), [*keys, BUCKET])
    out = joined.select(
        *df.columns,
        *[(F.sum(v).over(within) + F.col(f"_o_{n}")).alias(n) for n, v in values.items()],
    )
    return out
