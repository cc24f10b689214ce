"""The most similar items by shared tags, exactly and without comparing all pairs.

Similarity is the number of shared tags divided by the number of tags that either item has.
For every set of tags, an index keeps the few best items that have them all: those with the
fewest other tags first, and of these the best ranked. An item looks up every subset of its
own tags. If a candidate shares exactly the tags ``S`` and is not among the ``k + 1`` kept for
``S``, at least ``k`` others are more similar or equally similar and better ranked, so
nothing is lost. Work per item depends on its number of tags only, however common they are.

Items with more than ``MOST_TAGS`` tags have too many subsets. They are joined tag by tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import top_k_per_group

MOST_TAGS = 10


def _subsets(tags: str) -> Column:
    """All non-empty subsets of a non-empty array of up to 30 tags, each in the array's order."""
    masks = F.expr(f"sequence(1, cast(power(2, size({tags})) as int) - 1)")
    return F.transform(masks, lambda mask: F.filter(tags, lambda _, i: F.getbit(mask, i) == 1))


def _by_subset(items: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per item and subset of its tags: ``subset`` (its digest) and ``shared`` (its size)."""
    some = items.filter(F.size("tags") <= MOST_TAGS).select(*keep, F.explode(_subsets("tags")).alias("_s"))
    return some.select(*keep, F.unhex(F.md5(F.to_json("_s"))).alias("subset"), F.size("_s").alias("shared"))


def most_similar(items: DataFrame, candidates: DataFrame, key: str, rank_by: Sequence[tuple[str, bool]], k: int) -> DataFrame:
    """``key, similar_rank, similar, similarity``: the best ``k`` candidates of every item.

    Both tables have ``key`` and the array ``tags`` of distinct, sorted texts. ``rank_by``
    names columns of ``candidates`` that decide between equally similar ones, each with
    whether it falls; ``key`` decides last. Items without tags have no rows.
    """
    order = [F.col(c).desc() if falls else F.col(c).asc() for c, falls in rank_by]
    columns = [c for c, _ in rank_by]
    items = items.filter(F.size("tags") > 0).select(key, "tags", F.size("tags").alias("own"))
    candidates = candidates.filter(F.size("tags") > 0).select(F.col(key).alias("similar"), *columns, "tags", F.size("tags").alias("other"))

    kept = top_k_per_group(_by_subset(candidates, ["similar", "other", *columns]), ["subset"], [F.col("other"), *order, F.col("similar")], k + 1, "_place")
    found = _by_subset(items, [key, "own"]).join(kept.drop("_place", "shared"), "subset").drop("subset")

    wide = F.size("tags") > MOST_TAGS
    tag = F.explode("tags").alias("tag")
    every = candidates.select("similar", "other", *columns, tag)
    pairs = items.filter(wide).select(key, "own", tag).join(every, "tag").unionByName(
        items.filter(~wide).select(key, "own", tag).join(candidates.filter(wide).select("similar", "other", *columns, tag), "tag")
    )
    shared = pairs.groupBy(key, "own", "similar", "other", *columns).agg(F.count(F.lit(1)).cast("int").alias("shared"))

    both = found.unionByName(shared.select(found.columns)).filter(F.col(key) != F.col("similar"))
    best = both.groupBy(key, "own", "similar", "other", *columns).agg(F.max("shared").alias("shared"))
    scored = best.withColumn("similarity", F.col("shared") / (F.col("own") + F.col("other") - F.col("shared")))
    ranked = top_k_per_group(scored, [key], [F.desc("similarity"), *order, F.col("similar")], k, "similar_rank")
    return ranked.select(key, "similar_rank", "similar", "similarity")
