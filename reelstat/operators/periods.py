"""Analyses over a time axis bucketed into periods (decades by default)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numeric import SCORE_SCALE, exact_mean, round_half_up_ratio, to_units
from reelstat.operators.ranking import top_k_per_group, top_n


def bucket(c: str | Column, width: int = 10) -> Column:
    """``floor(value / width) * width`` as an int, e.g. the decade of a year."""
    x = F.col(c) if isinstance(c, str) else c
    return (F.floor(x / F.lit(width)) * F.lit(width)).cast("int")


def period_trend(
    df: DataFrame,
    year_col: str = "year",
    score_col: str = "rating_score",
    votes_col: str = "rating_count",
    width: int = 10,
    out: str = "decade",
) -> DataFrame:
    """Per period: rows, exact mean score (2 places) and mean votes rounded to a whole number."""
    return (
        df.select(bucket(year_col, width).alias(out), to_units(score_col).alias("_u"), F.col(votes_col).alias("_v"))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("_u").alias("_s"), F.sum(F.col("_v").cast("decimal(38,0)")).alias("_vs"))
        .select(
            out,
            "movie_count",
            exact_mean("_s", "movie_count", 2).alias("avg_rating"),
            round_half_up_ratio("_vs", "movie_count", 0).cast("bigint").alias("avg_rating_count"),
        )
    )


def top_per_period(
    df: DataFrame,
    k: int,
    min_votes: int,
    keep: Sequence[str],
    year_col: str = "year",
    order_by: Sequence[Column] | None = None,
    width: int = 10,
    out: str = "decade",
    rank_col: str = "rank_in_decade",
) -> DataFrame:
    """Best ``k`` rows per period; the vote threshold applies before ranking."""
    order = order_by or [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    qualified = df.filter(F.col("rating_count") >= min_votes).select(bucket(year_col, width).alias(out), *keep)
    return top_k_per_group(qualified, [out], order, k, rank_col)


def above_period_mean(
    df: DataFrame,
    n: int,
    min_votes: int,
    keep: Sequence[str],
    year_col: str = "year",
    score_col: str = "rating_score",
    votes_col: str = "rating_count",
    id_col: str = "movie_id",
    width: int = 10,
    out: str = "decade",
    broadcast_means: bool = False,
) -> DataFrame:
    """The ``n`` rows whose score most exceeds their period's mean.

    The mean covers all rows of the period; the vote threshold applies afterwards. The
    per-period means have one row per period. Set ``broadcast_means`` only where the range
    of years is bounded (at most 16 decades for years 1880-2030).
    """
    rows = df.select(*keep, bucket(year_col, width).alias(out), to_units(score_col).alias("_u"))
    means = rows.groupBy(out).agg(F.count(F.lit(1)).alias("_n"), F.sum("_u").alias("_s"))
    scale = F.lit(10**SCORE_SCALE).cast("decimal(38,0)")
    joined = rows.filter(F.col(votes_col) >= min_votes).join(F.broadcast(means) if broadcast_means else means, out)
    ranked = joined.select(
        *[c for c in keep if c not in (score_col, votes_col)],
        out,
        score_col,
        exact_mean("_s", "_n", 2).alias(f"{out}_avg_rating"),
        round_half_up_ratio(
            F.col("_u").cast("decimal(38,0)") * F.col("_n") - F.col("_s"),
            F.col("_n").cast("decimal(38,0)") * scale,
            2,
        ).alias(f"rating_above_{out}_avg"),
        votes_col,
    )
    return top_n(ranked, [F.col(f"rating_above_{out}_avg").desc(), F.col(votes_col).desc(), F.col(id_col).asc()], n)
