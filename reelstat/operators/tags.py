"""Statistics over multi-valued attributes (genres, countries, directors).

By default the input has one row per entity (``id_col`` unique), as cleaned catalogs do
(``ids_unique=False`` handles repeated ids with one more aggregation level). Each row's
tags are reduced to distinct tags with their multiplicity *before* exploding, so one
aggregation keyed by tag gives both the distinct-entity count and the pair-weighted sums.
That is one shuffle instead of the two a ``count(DISTINCT ...)`` plan needs, and the
partial aggregate shrinks even the most common tag to one row per map task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.numeric import SCORE_SCALE, exact_mean, round_half_up_ratio, to_units
from reelstat.functions.text import DEFAULT_EXCLUDED_PARTS, tag_multiplicities, tag_parts, unordered_pairs
from reelstat.operators.ranking import top_k_per_group, top_n
from reelstat.session import write_once


def explode_tags(
    df: DataFrame,
    tag_col: str,
    keep: Sequence[str | Column],
    out: str = "tag",
    sep: str = "/",
    exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS,
    distinct: bool = False,
) -> DataFrame:
    """One row per (row, tag). With ``distinct`` each tag appears once per row and the
    column ``m`` holds how many times the row listed it."""
    parts = tag_parts(tag_col, sep, exclude)
    if distinct:
        return df.select(*keep, F.inline(tag_multiplicities(parts))).withColumnRenamed("tag", out)
    return df.select(*keep, F.explode(parts).alias(out))


def tag_stats(
    df: DataFrame,
    tag_col: str,
    out: str,
    id_col: str = "movie_id",
    score_col: str = "rating_score",
    votes_col: str | None = "rating_count",
    places: int | None = 2,
    group_by: Sequence[str] = (),
    sep: str = "/",
    exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS,
    ids_unique: bool = True,
) -> DataFrame:
    """Per tag: distinct entities, mean score over (entity, tag) pairs and summed votes.

    A tag listed twice by one entity counts once in ``movie_count`` and twice in the mean
    and the vote total. With ``places`` the mean is exact and rounded half up; with
    ``places=None`` it is the unrounded double mean. With ``ids_unique=False`` (an id may
    occur on several rows) the pairs are first combined per (tag, id), which costs one more
    shuffle.
    """
    keep = [id_col, score_col, *group_by] + ([votes_col] if votes_col else [])
    pairs = explode_tags(df, tag_col, keep, out, sep, exclude, distinct=True)
    m = F.col("m").cast("bigint")
    sums = [F.sum(m).alias("_pairs")]
    if places is None:
        sums.append(F.sum(m * F.col(score_col)).alias("_score"))
    else:
        sums.append(F.sum(m * to_units(score_col)).alias("_score"))
    if votes_col:
        sums.append(F.sum(m * F.col(votes_col)).alias("total_rating_count"))
    if ids_unique:
        grouped = pairs.groupBy(out, *group_by).agg(F.count(F.lit(1)).alias("movie_count"), *sums)
    else:
        per_id = pairs.groupBy(out, *group_by, id_col).agg(*sums)
        totals = [F.sum(c).alias(c) for c in ["_pairs", "_score"] + (["total_rating_count"] if votes_col else [])]
        grouped = per_id.groupBy(out, *group_by).agg(F.count(F.lit(1)).alias("movie_count"), *totals)
    if places is None:
        mean = (F.col("_score") / F.col("_pairs")).alias("avg_rating")
    else:
        mean = exact_mean("_score", "_pairs", places).alias("avg_rating")
    cols = [out, *group_by, "movie_count", mean] + (["total_rating_count"] if votes_col else [])
    return grouped.select(*cols)


def top_k_per_tag(
    df: DataFrame,
    tag_col: str,
    out: str,
    k: int,
    order_by: Sequence[Column],
    keep: Sequence[str],
    rank_col: str,
    sep: str = "/",
    exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS,
) -> DataFrame:
    """The best ``k`` rows per tag, each row counted once per tag it lists."""
    pairs = explode_tags(df, tag_col, keep, out, sep, exclude, distinct=True).drop("m")
    return top_k_per_group(pairs, [out], order_by, k, rank_col)


def above_tag_mean(
    df: DataFrame,
    tag_col: str,
    out: str,
    n: int,
    min_votes: int,
    id_col: str = "movie_id",
    score_col: str = "rating_score",
    votes_col: str = "rating_count",
    keep: Sequence[str] = ("title",),
    sep: str = "/",
    exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS,
) -> DataFrame:
    """The ``n`` (tag, entity) pairs whose score most exceeds the tag's mean score.

    The mean covers every entity of the tag, each once; the vote threshold applies after.
    The margin uses the unrounded mean and both reported values are exact half-up roundings.
    The per-tag means are one row per tag; the join leaves the broadcast decision to
    adaptive execution, which measures that side at run time before broadcasting it.
    """
    pairs = explode_tags(df, tag_col, [id_col, score_col, votes_col, *keep], out, sep, exclude, distinct=True).drop("m")
    pairs = pairs.withColumn("_u", to_units(score_col))
    means = pairs.groupBy(out).agg(F.count(F.lit(1)).alias("_n"), F.sum("_u").alias("_s"))
    scale = F.lit(10**SCORE_SCALE).cast("decimal(38,0)")
    ranked = (
        pairs.filter(F.col(votes_col) >= min_votes)
        .join(means, out)
        .select(
            out,
            id_col,
            *keep,
            score_col,
            exact_mean("_s", "_n", 2).alias(f"{out}_avg_rating"),
            round_half_up_ratio(
                F.col("_u").cast("decimal(38,0)") * F.col("_n") - F.col("_s"),
                F.col("_n").cast("decimal(38,0)") * scale,
                2,
            ).alias("margin"),
            votes_col,
        )
    )
    return top_n(ranked, [F.col("margin").desc(), F.col(votes_col).desc(), F.col(id_col).asc(), F.col(out).asc()], n)


def tag_pairs(df: DataFrame, tag_col: str, sep: str = "/", exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS) -> DataFrame:
    """How many rows list each unordered pair of distinct tags (``genre_a < genre_b``).

    Pairs are formed inside each row from its own small tag set; nothing is paired across
    rows, and the count is a partial-then-final aggregate.
    """
    tags = F.array_sort(F.array_distinct(tag_parts(tag_col, sep, exclude)))
    return (
        df.select(F.inline(unordered_pairs(tags)))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def tag_distinct_approx(
    df: DataFrame,
    tag_col: str,
    out: str,
    id_col: str = "movie_id",
    rsd: float = 0.01,
    sep: str = "/",
    exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS,
) -> DataFrame:
    """Per tag, a HyperLogLog++ estimate of distinct ids (relative standard deviation ``rsd``).

    The sketches merge map-side and across tasks, so memory per tag is fixed however many
    ids the tag holds.
    """
    pairs = explode_tags(df, tag_col, [id_col], out, sep, exclude)
    return pairs.groupBy(out).agg(F.approx_count_distinct(id_col, rsd).alias(f"approx_{id_col.replace('_id', '')}_count"))


def character_pairs(text: str, first: str = "\u4e00", last: str = "\u9fff") -> Column:
    """Distinct pairs of neighbouring characters that both lie between ``first`` and ``last``."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    pairs = F.transform(places, lambda i: F.substring(F.col(text), i, F.lit(2)))
    return F.array_distinct(F.filter(pairs, lambda p: p.rlike(f"^[{first}-{last}]{{2}}$")))


def tag_keywords(df: DataFrame, tag_col: str, out: str, text: str, k: int, sep: str = "/", exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS) -> DataFrame:
    """Per tag, the ``k`` character pairs that are frequent in its rows' texts and rare elsewhere.

    A pair scores the share of the tag's rows that have it, times the logarithm of how rare
    it is among all rows. Each row names a tag and a pair once. Counts combine per map task,
    and the number of different pairs is bounded by the characters.
    """
    own = F.array_distinct(tag_parts(tag_col, sep, exclude))
    rows = write_once(df.select(own.alias("_tags"), character_pairs(text).alias("_pairs")), "text-pairs")
    everywhere = rows.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("_with"))
    sizes = rows.select(F.explode("_tags").alias(out)).groupBy(out).agg(F.count(F.lit(1)).alias("_rows"))
    both = rows.select(F.explode("_tags").alias(out), "_pairs").select(out, F.explode("_pairs").alias("pair"))
    counts = both.groupBy(out, "pair").agg(F.count(F.lit(1)).alias("movie_count"))
    rare = F.log(F.lit(rows.count()) / F.col("_with"))
    score = F.round(F.col("movie_count") / F.col("_rows") * rare, 6).alias("score")
    scored = counts.join(everywhere, "pair").join(sizes, out).select(out, "pair", "movie_count", score)
    ranked = top_k_per_group(scored, [out], [F.desc("score"), F.col("pair").asc()], k, "keyword_rank")
    return ranked.select(out, "keyword_rank", "pair", "movie_count", "score")
