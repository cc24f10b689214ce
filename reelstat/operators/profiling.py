"""Table profiling: schema, preview, missing values, numeric summaries, row audits.

Each profile is a single aggregate over the table, so profiling N columns costs one scan,
and the aggregate's one-row result is turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.numeric import round_half_up_ratio


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column position (from 1), name and Spark simple type name, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def preview(df: DataFrame, n: int, order_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (optionally only ``columns``), values unchanged.

    A top-n, not a full sort. Print it with ``show(n, truncate=..., vertical=...)``.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(*columns) if columns else top


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, values that are null or blank once rendered as text and trimmed.

    Only U+0020 is trimmed, so a value of other white space is present. ``missing_pct`` is
    ``100 * missing / rows`` rounded half up to 2 places, null for an empty table.
    """
    counts = [F.count_if(F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")).alias(f"m{i}") for i, c in enumerate(columns)]
    one_row = df.agg(F.count(F.lit(1)).alias("rows"), *counts)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count")) for i, c in enumerate(columns)])
    return one_row.select("rows", F.inline(entries)).select(
        "column_name",
        "missing_count",
        F.when(F.col("rows") > 0, round_half_up_ratio(F.col("missing_count") * 100, F.col("rows"), 2)).alias("missing_pct"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as doubles.

    Nulls are ignored; the standard deviation is null below two values, and everything but
    the count is null when a column has no values.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one_row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one_row.select(F.inline(entries))


def row_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before a transformation, after it, and removed, as one row.

    The second count is a scalar subquery, so both counts run in one query without joining
    the two tables.
    """
    after_rows = after.select(F.count(F.lit(1))).scalar()
    return before.agg(F.count(F.lit(1)).alias("rows_before")).select(
        "rows_before",
        after_rows.alias("rows_after"),
        (F.col("rows_before") - after_rows).alias("rows_removed"),
    )
