"""Tag statistics, pairs, exact rounding and ranking against brute-force Python."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelstat.functions.numeric import round_half_up_ratio
from reelstat.operators import tags
from reelstat.operators.periods import above_period_mean, top_per_period
from reelstat.plans import catalog

CATALOG_SCHEMA = "movie_id bigint, title string, year int, rating_score double, rating_count bigint, genres string"


def parts(text):
    if text is None:
        return []
    return [p.strip(" ") for p in text.split("/") if p.strip(" ") not in ("", "Unknown")]


def half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize(
    "num, den, places",
    [(1, 8, 2), (5, 1000, 2), (-5, 1000, 2), (1005, 1000, 2), (2675, 1000, 2), (1, 3, 0), (3, 2, 0), (-3, 2, 0), (7, 0, 2),
     (10**20 + 5, 10**21, 1), (625, 100, 1)],
)
def test_round_half_up_ratio(spark, num, den, places):
    got = spark.createDataFrame([(str(num), str(den))], "n string, d string").select(
        round_half_up_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"), places).alias("r")
    ).first().r
    want = None if den == 0 else half_up(Decimal(num) / Decimal(den), places)
    assert got == want


def test_tag_stats_brute_force(spark):
    # Made-up catalog rows with repeated, padded, ideographic-space and placeholder tags.
    rows = [
        (1, "A", 1994, 9.0, 2000, "剧情/犯罪"),
        (2, "B", 1999, 8.0, 1000, " 剧情 / 剧情 "),
        (3, "C", 1990, 0.0, 0, "剧情//Unknown"),
        (4, "D", 2000, 9.05, 999, ""),
        (5, "E", 1880, 10.0, 1500, "　剧情/Comedy"),
        (6, "F", 2005, 4.45, 3, "Comedy/comedy"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {r.genre: r for r in catalog.genre_stats_of(df).collect()}
    movies, pairs, scores, votes = defaultdict(set), Counter(), defaultdict(Decimal), Counter()
    for mid, _, _, score, v, g in rows:
        for p in parts(g):
            movies[p].add(mid)
            pairs[p] += 1
            scores[p] += Decimal(str(score))
            votes[p] += v
    assert set(got) == set(movies)
    for g in movies:
        assert got[g].movie_count == len(movies[g])
        assert got[g].avg_rating == half_up(scores[g] / pairs[g], 2)
        assert got[g].total_rating_count == votes[g]
    ordered = [r.genre for r in catalog.genre_stats_of(df).collect()]
    assert ordered == sorted(movies, key=lambda g: (-len(movies[g]), -got[g].avg_rating, g))


def test_genre_pairs_brute_force(spark, sf):
    cat = catalog.analytic_catalog(spark, sf)
    got = {(r.a, r.b): r.movie_count for r in tags.tag_pairs(cat, "genres").collect()}
    want = Counter()
    for r in cat.select("genres").collect():
        for a, b in itertools.combinations(sorted(set(parts(r.genres))), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_genre_decade_matrix_adds_up(spark, sf):
    matrix = catalog.genre_decade_matrix(spark, sf).groupBy("genre").agg(F.sum("movie_count").alias("n"))
    stats = catalog.genre_stats(spark, sf).select("genre", F.col("movie_count").alias("n"))
    assert sorted(map(tuple, matrix.collect())) == sorted(map(tuple, stats.collect()))


def test_decade_trend_adds_up(spark, sf):
    total = catalog.decade_trend(spark, sf).agg(F.sum("movie_count")).first()[0]
    assert total == catalog.analytic_catalog(spark, sf).count()


def test_genre_distinct_approx_within_bounds(spark, sf):
    exact = {r.genre: r.movie_count for r in catalog.genre_stats(spark, sf).collect()}
    approx = {r.genre: r.approx_movie_count for r in catalog.genre_distinct_approx(spark, sf).collect()}
    assert set(exact) == set(approx)
    for g, n in exact.items():
        assert abs(approx[g] - n) <= (2 if n < 40 else 0.05 * n)


def test_top_per_period_ties_and_threshold(spark):
    # Made-up catalog rows with ties on score and votes and one row below the threshold.
    rows = [
        (1, "a", 1991, 9.0, 1000, "x"),
        (2, "b", 1992, 9.0, 1000, "x"),
        (3, "c", 1993, 9.0, 2000, "x"),
        (4, "d", 1994, 9.5, 999, "x"),
        (5, "e", 1995, 8.0, 5000, "x"),
        (6, "f", 2001, 1.0, 1000, "x"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = [(r.decade, r.rank_in_decade, r.movie_id) for r in catalog.decade_top3_of(df).collect()]
    assert got == [(2000, 1, 6), (1990, 1, 3), (1990, 2, 1), (1990, 3, 2)]


def test_above_period_mean_uses_all_rows(spark):
    rows = [
        (1, "a", 1991, 9.0, 2000, "x"),
        (2, "b", 1992, 0.0, 5, "x"),
        (3, "c", 1993, 6.0, 1000, "x"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = [(r.movie_id, r.decade_avg_rating, r.rating_above_decade_avg) for r in above_period_mean(df, 10, 1000, ["movie_id", "title", "year", "rating_score", "rating_count"]).collect()]
    assert got == [(1, 5.0, 4.0), (3, 5.0, 1.0)]


def test_genre_top3_counts_a_movie_once_per_genre(spark):
    rows = [
        (1, "a", 1991, 9.0, 2000, "x/x/y"),
        (2, "b", 1992, 8.0, 2000, "x"),
        (3, "c", 1993, 7.0, 2000, "x"),
        (4, "d", 1994, 6.0, 2000, "x"),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    order = [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    got = sorted((r.genre, r.rank_in_genre, r.movie_id) for r in tags.top_k_per_tag(df, "genres", "genre", 3, order, ["movie_id", "rating_score", "rating_count"], "rank_in_genre").collect())
    assert got == [("x", 1, 1), ("x", 2, 2), ("x", 3, 3), ("y", 1, 1)]


def test_top_per_period_plan_limits_before_shuffle(spark, sf):
    plan = catalog.decade_top3(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_rated_uses_bounded_top_n(spark, sf):
    plan = catalog.top_rated(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_no_python_in_catalog_plans(spark, sf):
    for plan_fn in (catalog.genre_stats, catalog.decade_trend, catalog.above_decade_mean, catalog.genre_pairs):
        plan = plan_fn(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_per_period_operator_keeps_columns(spark):
    df = spark.createDataFrame([(1, "a", 1991, 9.0, 2000, "x")], CATALOG_SCHEMA)
    out = top_per_period(df, 3, 1000, ["movie_id", "rating_score", "rating_count"])
    assert out.columns == ["decade", "movie_id", "rating_score", "rating_count", "rank_in_decade"]


def test_tag_stats_with_repeated_ids(spark, sf):
    cat = catalog.analytic_catalog(spark, sf)
    doubled = cat.unionByName(cat.limit(300))
    unique = sorted(map(tuple, tags.tag_stats(cat, "genres", "genre").collect()))
    repeated = {r.genre: r for r in tags.tag_stats(doubled, "genres", "genre", ids_unique=False).collect()}
    # Repeated rows add pairs but no distinct movies.
    assert sorted((g, repeated[g].movie_count) for g in repeated) == sorted((r[0], r[1]) for r in unique)
