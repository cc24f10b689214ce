"""Jobs on films rather than catalog rows: recommendations and merged duplicates."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.text import tag_parts
from reelstat.operators.components import component_labels
from reelstat.operators.near_titles import near_text_links
from reelstat.operators.similarity import most_similar
from reelstat.plans.catalog import analytic_catalog
from reelstat.plans.presets import CATALOG_COLUMNS, MIN_VOTES
from reelstat.session import fresh_folder, write_once

TAG_COLUMNS = ("genres", "countries", "directors")


def movie_tags() -> Column:
    """A movie's distinct genres, countries and directors, sorted; equal names of different kinds differ."""
    kinds = [F.transform(tag_parts(c), lambda t, kind=c: F.concat(F.lit(f"{kind}/"), t)) for c in TAG_COLUMNS]
    return F.array_sort(F.array_distinct(F.concat(*kinds)))


def similar_movies(spark: SparkSession, folder: str, k: int = 5, min_votes: int = MIN_VOTES) -> DataFrame:
    """For every movie, the ``k`` most similar ones with enough votes by genres, countries and directors."""
    columns = ["movie_id", "title", "rating_score", "rating_count", *TAG_COLUMNS]
    catalog = analytic_catalog(spark, folder, columns).select("movie_id", "title", "rating_score", "rating_count", movie_tags().alias("tags"))
    movies = write_once(catalog, "tagged-movies")
    supported = movies.filter(F.col("rating_count") >= min_votes)
    found = most_similar(movies, supported, "movie_id", [("rating_score", True), ("rating_count", True)], k)
    titles = movies.select(F.col("movie_id").alias("similar"), F.col("title").alias("similar_title"))
    return found.join(titles, "similar").select("movie_id", "similar_rank", F.col("similar").alias("similar_movie_id"), "similar_title", "similarity")


def catalog_film_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge catalog ids that stand for the same film into one record per film.

    Movies match that share a year and a director and whose titles, or original titles, are
    equal or one character apart; matches are transitive. Writes ``film_ids`` (the film of
    every movie) and ``films`` (the record of its movie with most votes) and returns the latter.
    """
    out_dir = out_dir or fresh_folder(spark, "catalog_film_merge")
    movies = write_once(analytic_catalog(spark, folder), "analytic-catalog")
    directed = movies.select("movie_id", "year", "title", "original_title", F.explode(F.array_distinct(tag_parts("directors"))).alias("director"))
    links = [near_text_links(directed, "movie_id", text, ["year", "director"]) for text in ("title", "original_title")]
    films = component_labels(links[0].union(links[1]))
    ids = movies.select("movie_id").join(films.withColumnRenamed("node", "movie_id"), "movie_id", "left")
    ids_path = os.path.join(out_dir, "film_ids")
    ids.select("movie_id", F.coalesce("component", "movie_id").alias("film_id")).write.mode("overwrite").parquet(ids_path)

    # The record is chosen by votes and id alone; texts are joined to the winners only.
    members = movies.select("movie_id", "rating_count").join(spark.read.parquet(ids_path), "movie_id")
    best = F.max(F.struct("rating_count", (-F.col("movie_id")).alias("id"))).alias("_best")
    chosen = members.groupBy("film_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"), best)
    merged = chosen.select("film_id", "movie_ids", (-F.col("_best.id")).alias("movie_id")).join(movies, "movie_id")
    merged.select("film_id", "movie_ids", *CATALOG_COLUMNS[1:]).write.mode("overwrite").parquet(os.path.join(out_dir, "films"))
    return spark.read.parquet(os.path.join(out_dir, "films"))
