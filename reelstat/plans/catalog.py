"""Catalog analyses over a folder holding ``movies_raw.parquet``.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame; the
``*_of`` variants take an already cleaned catalog so several analyses can share one
materialised table (see :mod:`reelstat.plans.jobs`).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import cleaning, profiling, tags
from reelstat.operators.components import connected_components
from reelstat.operators.dependencies import dependencies
from reelstat.operators.model import feature_frame, fit_and_predict
from reelstat.operators.periods import above_period_mean, bucket, period_trend, top_per_period
from reelstat.operators.ranking import top_n
from reelstat.operators.sampling import stratified_sample
from reelstat.plans.presets import (
    ANALYTIC,
    CATALOG_COLUMNS,
    DESCRIPTIVE,
    MIN_VOTES,
    MINIMAL,
    NUMERIC_COLUMNS,
)
from reelstat.session import fresh_folder, write_once
from reelstat.sources.tables import read_table

RAW = "movies_raw"


def raw_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalog table, every field as exported."""
    return read_table(spark, folder, RAW)


# ---------------------------------------------------------------- cleaned catalogs


def analytic_catalog_of(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Analytic cleaning: required fields, 'Unknown' placeholders, parsed numbers with null
    counts as 0, year 1880-2030 and score 0-10, one row per id (earliest arrival).

    ``columns`` keeps only those columns, chosen before the dedupe shuffle so that wide text
    such as summaries is neither read nor shuffled by analyses that do not use it.
    """
    return cleaning.clean(raw, ANALYTIC, columns)


def analytic_catalog(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The analytically cleaned catalog of ``folder`` (optionally only ``columns``)."""
    return analytic_catalog_of(raw_catalog(spark, folder), columns)


def descriptive_catalog_of(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Descriptive cleaning: required fields, placeholders in the catalog's language, parsed
    numbers (unparsable stay null), no range check, one row per id (earliest arrival).
    ``columns`` keeps only those columns, chosen before the dedupe shuffle."""
    return cleaning.clean(raw, DESCRIPTIVE, columns)


def descriptive_catalog(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The descriptively cleaned catalog of ``folder`` (optionally only ``columns``)."""
    return descriptive_catalog_of(raw_catalog(spark, folder), columns)


def clean_minimal_of(raw: DataFrame) -> DataFrame:
    """Id, parsed score and genres only; all three required; one row per id."""
    return cleaning.clean(raw.select("src_row", *MINIMAL.output), MINIMAL)


def clean_minimal(spark: SparkSession, folder: str) -> DataFrame:
    """The minimally cleaned catalog (id, score, genres) the benchmarked query reads."""
    return clean_minimal_of(raw_catalog(spark, folder))


# ---------------------------------------------------------------- raw table reports


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions, names and Spark types of the raw catalog."""
    return profiling.schema_report(spark, raw_catalog(spark, folder))


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest-arriving raw rows, unchanged."""
    return profiling.preview(raw_catalog(spark, folder), 5, ["src_row"])


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (null or blank) values per catalog column of the raw table."""
    return profiling.missing_profile(raw_catalog(spark, folder), CATALOG_COLUMNS)


def numeric_summary_of(catalog: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric columns."""
    return profiling.numeric_summary(catalog, NUMERIC_COLUMNS)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric summary of the descriptively cleaned catalog."""
    return numeric_summary_of(descriptive_catalog(spark, folder, ["movie_id", *NUMERIC_COLUMNS]))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, rows left by descriptive cleaning, and rows removed."""
    raw = raw_catalog(spark, folder)
    return profiling.row_audit(raw, descriptive_catalog_of(raw, ["movie_id"]))


def catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows analytic cleaning rejects, with the first failed rule (or 'duplicate')."""
    return cleaning.quarantine(raw_catalog(spark, folder), ANALYTIC)


def catalog_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids exported more than once, and whether any two copies differ in any catalog field.

    Repeated ids are found on the id column alone; only their rows' text is compared. Copies
    differ in a column when it mixes null and non-null values or when its min and max
    differ, which is exact and needs no pairwise comparison.
    """
    raw = raw_catalog(spark, folder).filter(F.col("movie_id").isNotNull())
    repeated = raw.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("movie_id")
    raw = raw.join(repeated, "movie_id", "left_semi")
    others = [c for c in CATALOG_COLUMNS if c != "movie_id"]
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.min("src_row").alias("first_src_row"),
        F.max("src_row").alias("last_src_row"),
    ]
    for i, c in enumerate(others):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    grouped = raw.groupBy("movie_id").agg(*aggs).filter(F.col("copies") >= 2)
    differs = F.lit(False)
    for i, _ in enumerate(others):
        mixed = (F.col(f"n{i}") > 0) & (F.col(f"n{i}") < F.col("copies"))
        differs = differs | mixed | F.coalesce(F.col(f"lo{i}") != F.col(f"hi{i}"), F.lit(False))
    return grouped.select("movie_id", "copies", "first_src_row", "last_src_row", differs.alias("conflicting"))


# ---------------------------------------------------------------- analyses


def genre_stats_of(catalog: DataFrame) -> DataFrame:
    """Per-genre statistics of a cleaned catalog, most common genres first."""
    stats = tags.tag_stats(catalog, "genres", "genre")
    return stats.orderBy(F.col("movie_count").desc(), F.col("avg_rating").desc(), F.col("genre").asc())


def genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre of the analytic catalog: distinct movies, exact mean score, total votes."""
    return genre_stats_of(analytic_catalog(spark, folder, ["movie_id", "rating_score", "rating_count", "genres"]))


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per production country: distinct movies, exact mean score and total votes."""
    stats = tags.tag_stats(analytic_catalog(spark, folder, ["movie_id", "rating_score", "rating_count", "countries"]), "countries", "country")
    return stats.orderBy(F.col("movie_count").desc(), F.col("avg_rating").desc(), F.col("country").asc())


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per director name: distinct movies, exact mean score and total votes."""
    return tags.tag_stats(analytic_catalog(spark, folder, ["movie_id", "rating_score", "rating_count", "directors"]), "directors", "director")


def genre_stats_minimal_of(minimal: DataFrame) -> DataFrame:
    """Per-genre distinct movies and unrounded mean score of a minimal catalog."""
    stats = tags.tag_stats(minimal, "genres", "genre", votes_col=None, places=None)
    return stats.orderBy(F.col("movie_count").desc(), F.col("avg_rating").desc(), F.col("genre").asc())


def genre_stats_minimal(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmarked query: per genre, distinct movies and unrounded mean score."""
    return genre_stats_minimal_of(clean_minimal(spark, folder))


def genre_decade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and release decade: distinct movies and exact mean score."""
    catalog = analytic_catalog(spark, folder, ["movie_id", "rating_score", "genres", "year"]).withColumn("decade", bucket("year"))
    return tags.tag_stats(catalog, "genres", "genre", votes_col=None, group_by=["decade"])


def top_rated_of(catalog: DataFrame, n: int = 10, min_votes: int = MIN_VOTES) -> DataFrame:
    """The ``n`` best-scored movies with at least ``min_votes`` votes."""
    cols = ["movie_id", "title", "year", "rating_score", "rating_count", "genres", "countries"]
    qualified = catalog.filter(F.col("rating_count") >= min_votes).select(*cols)
    return top_n(qualified, [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()], n)


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-scored movies with at least 1000 votes."""
    return top_rated_of(analytic_catalog(spark, folder, ["movie_id", "title", "year", "rating_score", "rating_count", "genres", "countries"]))


def decade_trend_of(catalog: DataFrame) -> DataFrame:
    """Per release decade: movies, exact mean score and mean votes, in decade order."""
    return period_trend(catalog).orderBy("decade")


def decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Decade trend of the analytic catalog."""
    return decade_trend_of(analytic_catalog(spark, folder, ["movie_id", "year", "rating_score", "rating_count"]))


def decade_top3_of(catalog: DataFrame, k: int = 3, min_votes: int = MIN_VOTES) -> DataFrame:
    """The best ``k`` movies with at least ``min_votes`` votes in each decade."""
    keep = ["movie_id", "title", "year", "rating_score", "rating_count"]
    ranked = top_per_period(catalog, k, min_votes, keep)
    return ranked.select("decade", "rank_in_decade", *keep).orderBy(F.col("decade").desc(), "rank_in_decade")


def decade_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-scored movies with at least 1000 votes in each decade."""
    return decade_top3_of(analytic_catalog(spark, folder, ["movie_id", "title", "year", "rating_score", "rating_count"]))


def above_decade_mean_of(catalog: DataFrame, n: int = 10, min_votes: int = MIN_VOTES) -> DataFrame:
    """The ``n`` movies with enough votes whose score most exceeds their decade's mean."""
    keep = ["movie_id", "title", "year", "rating_score", "rating_count"]
    return above_period_mean(catalog, n, min_votes, keep, broadcast_means=True)


def above_decade_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies with at least 1000 votes furthest above their decade's mean."""
    return above_decade_mean_of(analytic_catalog(spark, folder, ["movie_id", "title", "year", "rating_score", "rating_count"]))


def genre_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-scored movies with at least 1000 votes in each genre."""
    catalog = analytic_catalog(spark, folder, ["movie_id", "title", "rating_score", "rating_count", "genres"]).filter(F.col("rating_count") >= MIN_VOTES)
    order = [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    keep = ["movie_id", "title", "rating_score", "rating_count"]
    ranked = tags.top_k_per_tag(catalog, "genres", "genre", 3, order, keep, "rank_in_genre")
    return ranked.select("genre", "rank_in_genre", *keep)


def above_genre_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (genre, movie) pairs with at least 1000 votes furthest above the genre's mean."""
    cat = analytic_catalog(spark, folder, ["movie_id", "title", "rating_score", "rating_count", "genres"])
    return tags.above_tag_mean(cat, "genres", "genre", 10, MIN_VOTES)


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How many movies list each pair of different genres."""
    pairs = tags.tag_pairs(analytic_catalog(spark, folder, ["movie_id", "genres"]), "genres")
    return pairs.select(F.col("a").alias("genre_a"), F.col("b").alias("genre_b"), "movie_count")


def genre_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct movies per genre (HyperLogLog++), for very large catalogs."""
    return tags.tag_distinct_approx(analytic_catalog(spark, folder, ["movie_id", "genres"]), "genres", "genre")


def title_year_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles (trimmed of U+0020) released in the same year under several ids."""
    catalog = analytic_catalog(spark, folder, ["movie_id", "title", "year"]).select(F.trim("title").alias("title_key"), "year", "movie_id")
    grouped = catalog.groupBy("title_key", "year").agg(
        F.count(F.lit(1)).alias("movie_count"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    return grouped.filter(F.col("movie_count") >= 2)


def title_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ids likely describing the same film: linked by the same year and the same trimmed
    title or the same non-blank trimmed original title, transitively."""
    movies = analytic_catalog(spark, folder, ["movie_id", "year", "title", "original_title"]).select(
        "movie_id", "year", F.trim("title").alias("t"), F.trim("original_title").alias("o")
    )
    by_title = movies.select("movie_id", F.struct(F.lit("title").alias("kind"), "year", F.col("t").alias("text")).alias("grp"))
    by_original = movies.filter(F.col("o").isNotNull() & (F.col("o") != "")).select(
        "movie_id", F.struct(F.lit("original").alias("kind"), "year", F.col("o").alias("text")).alias("grp")
    )
    clusters = connected_components(by_title.unionByName(by_original), node="movie_id", group="grp")
    return clusters.select(
        "movie_id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def catalog_stratified_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the analytic catalog, drawn within each decade."""
    catalog = analytic_catalog(spark, folder)
    return stratified_sample(catalog, bucket("year"), "movie_id", fraction, seed)


def rating_prediction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Learn scores of rated movies (score > 0) from genres, countries, decade and
    popularity; train on ids with ``movie_id % 5 != 0`` and predict the others.

    Saves the model and the test and baseline errors under ``out_dir``.
    """
    out_dir = out_dir or fresh_folder(spark, "rating_prediction")
    columns = ["movie_id", "rating_score", "genres", "countries", "year", "rating_count", "collect_count"]
    # Written once: every stage of the training reads the features again.
    rated = write_once(feature_frame(analytic_catalog(spark, folder, columns).filter(F.col("rating_score") > 0)), "rating-features")
    held_out = (F.col("movie_id") % 5) == 0
    predictions, evaluation = fit_and_predict(rated.filter(~held_out), rated.filter(held_out), os.path.join(out_dir, "model"))
    spark.createDataFrame(
        [(evaluation.test_rmse, evaluation.baseline_rmse, evaluation.test_rows)],
        "test_rmse double, baseline_rmse double, test_rows bigint",
    ).write.mode("overwrite").json(os.path.join(out_dir, "evaluation"))
    predictions.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


def director_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-scored movies with at least 1000 votes per director name."""
    cat = analytic_catalog(spark, folder, ["movie_id", "title", "rating_score", "rating_count", "directors"]).filter(F.col("rating_count") >= MIN_VOTES)
    order = [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    keep = ["movie_id", "title", "rating_score", "rating_count"]
    ranked = tags.top_k_per_tag(cat, "directors", "director", 3, order, keep, "rank_in_director")
    return ranked.select("director", "rank_in_director", *keep)


def country_decade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per production country and release decade: distinct movies and exact mean score."""
    cat = analytic_catalog(spark, folder, ["movie_id", "rating_score", "countries", "year"]).withColumn("decade", bucket("year"))
    return tags.tag_stats(cat, "countries", "country", votes_col=None, group_by=["decade"])


def catalog_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each raw catalog column follows from any other one or two, to find keys and contradictions."""
    return dependencies(raw_catalog(spark, folder), CATALOG_COLUMNS)


def genre_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` character pairs that best characterise the summaries of each genre."""
    movies = analytic_catalog(spark, folder, ["movie_id", "genres", "summary"]).filter(F.col("summary").isNotNull())
    return tags.tag_keywords(movies, "genres", "genre", "summary", k)
