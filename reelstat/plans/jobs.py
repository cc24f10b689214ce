"""Multi-step catalog jobs that write their results.

Each job writes under an output folder (a fresh folder under the session's checkpoint root
unless one is given), reads its main table back from what it wrote and returns it. Reading
back cuts the lineage: later steps and a lost executor restart from the written files, not
from the raw scan and its dedupe shuffle.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.timefn import utc_date
from reelstat.operators import cleaning, profiling
from reelstat.operators.periods import bucket
from reelstat.plans import catalog
from reelstat.plans.presets import ANALYTIC, CATALOG_COLUMNS, NUMERIC_COLUMNS
from reelstat.session import fresh_folder, list_subfolders, path_exists

log = logging.getLogger(__name__)

SHARED_VIEW = "catalog"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def catalog_cleaning_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile the raw catalog, clean it with the descriptive rules and report before/after.

    Writes ``schema``, ``preview``, ``missing_profile``, ``cleaned``, ``audit``,
    ``numeric_summary`` and ``cleaned_sample`` under ``out_dir`` and returns the cleaned
    table as written.
    """
    out_dir = out_dir or fresh_folder(spark, "catalog_cleaning_report")
    raw = catalog.raw_catalog(spark, folder)
    _write(profiling.schema_report(spark, raw), os.path.join(out_dir, "schema"))
    _write(profiling.preview(raw, 5, ["src_row"]), os.path.join(out_dir, "preview"))
    _write(profiling.missing_profile(raw, CATALOG_COLUMNS), os.path.join(out_dir, "missing_profile"))
    cleaned_path = os.path.join(out_dir, "cleaned")
    _write(catalog.descriptive_catalog_of(raw), cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    audit = profiling.row_audit(raw, cleaned)
    _write(audit, os.path.join(out_dir, "audit"))
    _write(profiling.numeric_summary(cleaned, NUMERIC_COLUMNS), os.path.join(out_dir, "numeric_summary"))
    _write(profiling.preview(cleaned, 10, ["movie_id"]), os.path.join(out_dir, "cleaned_sample"))
    for row in spark.read.parquet(os.path.join(out_dir, "audit")).collect():
        log.info("raw rows %s, cleaned rows %s, removed %s", row.rows_before, row.rows_after, row.rows_removed)
    return cleaned


ANALYSES = {
    "genre_stats": catalog.genre_stats_of,
    "top_rated": catalog.top_rated_of,
    "decade_trend": catalog.decade_trend_of,
    "decade_top3": catalog.decade_top3_of,
    "above_decade_mean": catalog.above_decade_mean_of,
}


def catalog_analysis_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean with the analytic rules once, share the table, and write the five analyses.

    The cleaned catalog is written once and registered as the temporary view ``catalog``;
    every analysis reads that table instead of repeating the scan and dedupe.
    """
    return write_analyses(spark, catalog.analytic_catalog(spark, folder), out_dir or fresh_folder(spark, "catalog_analysis_job"))


def write_analyses(spark: SparkSession, cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write a cleaned catalog and the five analyses of it; return the catalog as written."""
    table_path = os.path.join(out_dir, "catalog")
    _write(cleaned, table_path)
    shared = spark.read.parquet(table_path)
    shared.createOrReplaceTempView(SHARED_VIEW)
    log.info("cleaned catalog rows: %d", shared.count())
    for name, analysis in ANALYSES.items():
        _write(analysis(spark.table(SHARED_VIEW)), os.path.join(out_dir, name))
    return shared


def quarantine_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the analytic catalog and, beside it, every rejected row with its reason."""
    out_dir = out_dir or fresh_folder(spark, "catalog_quarantine")
    raw = catalog.raw_catalog(spark, folder)
    _write(catalog.analytic_catalog_of(raw), os.path.join(out_dir, "catalog"))
    _write(cleaning.quarantine(raw, ANALYTIC), os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def catalog_partitioned_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the analytic catalog as Parquet folders ``decade=<d>``, replacing earlier output,
    and report the rows stored per folder.

    Rows are not repartitioned by decade first: that would send a dominant decade to one task.
    Each task writes its own share of every decade instead.
    """
    out_dir = out_dir or fresh_folder(spark, "catalog_partitioned_export")
    path = os.path.join(out_dir, "catalog_by_decade")
    table = catalog.analytic_catalog(spark, folder).withColumn("decade", bucket("year"))
    table.write.mode("overwrite").partitionBy("decade").parquet(path)
    written = spark.read.parquet(path)
    return written.groupBy(F.col("decade").cast("int").alias("decade")).agg(F.count(F.lit(1)).alias("movie_count"))


def read_partitioned_export(spark: SparkSession, path: str) -> DataFrame:
    """The catalog rows of a decade-partitioned export, without the partition column."""
    return spark.read.parquet(path).select(*CATALOG_COLUMNS)


# ---------------------------------------------------------------- incremental upsert

UPSERT_COLUMNS = (*CATALOG_COLUMNS, "loaded_at")


def valid_loads(raw: DataFrame) -> DataFrame:
    """Valid, typed catalog rows with their load time and arrival order (no dedupe)."""
    flagged = cleaning.classify(raw, ANALYTIC)
    return flagged.filter(F.col(cleaning.REASON).isNull()).select(*UPSERT_COLUMNS, "src_row")


def upsert(current: DataFrame | None, batch: DataFrame, keys: Sequence[str] = ("movie_id",)) -> DataFrame:
    """Merge a batch into the table by ``keys``: the latest loaded_at wins, ties to the
    larger src_row. Associative, commutative and idempotent, so batch boundaries and
    reruns do not change the result."""
    union = batch if current is None else current.unionByName(batch)
    rest = [c for c in UPSERT_COLUMNS if c not in ("movie_id", "loaded_at")]
    best = F.max(F.struct("loaded_at", "src_row", *rest)).alias("_w")
    merged = union.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ("loaded_at", "src_row", *rest)])


def merge_version(spark: SparkSession, table_dir: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write ``merge(current table or None)`` as the next version ``v=<n>`` and return it.

    A version counts once its write has finished, so a run that stopped part way is
    replaced by the next one.
    """
    names = [v for v in list_subfolders(spark, table_dir) if v.startswith("v=")]
    done = [int(v.split("=", 1)[1]) for v in names if path_exists(spark, os.path.join(table_dir, v, "_SUCCESS"))]
    newest = max(done, default=0)
    current = spark.read.parquet(os.path.join(table_dir, f"v={newest}")) if newest else None
    written = os.path.join(table_dir, f"v={newest + 1}")
    _write(merge(current), written)
    return spark.read.parquet(written)


def upsert_batches(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge the raw rows of one or more load days into the table by movie_id.

    Only the rows given and the current table are read. The merge keeps the latest load and
    is associative, commutative and idempotent, so applying the days in date order, all at
    once or again gives the same table.
    """
    return merge_version(spark, table_dir, lambda current: upsert(current, valid_loads(raw)))


def catalog_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Maintain the cleaned catalog by merging daily load batches; return the final table."""
    table_dir = table_dir or fresh_folder(spark, "catalog_upsert")
    final = upsert_batches(spark, catalog.raw_catalog(spark, folder), table_dir)
    return final.select(*UPSERT_COLUMNS)


def version_starts(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The loads that changed a movie, in order of arrival: its first, and each that differs
    from the one before it in any column.

    Loads that changed nothing are not kept. Merging them again adds nothing, so a load day
    can be merged twice; days are merged in date order.
    """
    rows = loads if current is None else current.unionByName(loads)
    arrival = Window.partitionBy("movie_id").orderBy("loaded_at", "src_row")
    values = F.struct(*[c for c in CATALOG_COLUMNS if c != "movie_id"])
    compared = rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(arrival)))
    return compared.filter(~F.col("_same")).drop("_same")


def catalog_version_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each movie across the catalog loads, with the time it held."""
    table_dir = table_dir or fresh_folder(spark, "catalog_version_history")
    loads = valid_loads(catalog.raw_catalog(spark, folder))
    starts = merge_version(spark, table_dir, lambda current: version_starts(current, loads))
    arrival = Window.partitionBy("movie_id").orderBy("loaded_at", "src_row")
    return starts.select(
        "movie_id",
        F.row_number().over(arrival).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(arrival).alias("valid_to"),
        *[c for c in CATALOG_COLUMNS if c != "movie_id"],
    )


def catalog_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load day: raw rows, rows passing analytic validation, distinct valid movies
    and movies loaded validly for the first time that day (to watch the daily batches).

    Each figure is an aggregate per day or per movie (first valid day), so the work is two
    partial-then-final aggregations and a join of two tables with one row per day.
    """
    flagged = cleaning.classify(catalog.raw_catalog(spark, folder), ANALYTIC).select(
        "movie_id", utc_date("loaded_at").alias("load_day"), F.col(cleaning.REASON).isNull().alias("valid")
    )
    per_day = flagged.groupBy("load_day").agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if("valid").alias("valid_rows"))
    valid = flagged.filter("valid")
    movies = valid.groupBy("load_day", "movie_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("load_day").agg(
        F.count(F.lit(1)).alias("movies")
    )
    first_days = valid.groupBy("movie_id").agg(F.min("load_day").alias("load_day")).groupBy("load_day").agg(
        F.count(F.lit(1)).alias("new_movies")
    )
    out = per_day.join(movies, "load_day", "left").join(first_days, "load_day", "left")
    return out.select(
        "load_day",
        "raw_rows",
        "valid_rows",
        F.coalesce("movies", F.lit(0)).alias("movies"),
        F.coalesce("new_movies", F.lit(0)).alias("new_movies"),
    )


# ---------------------------------------------------------------- coverage of the loads


def store_day_summaries(raw: DataFrame, table_dir: str, precision: int = 14) -> None:
    """Write one sketch of the distinct movie ids per UTC load day, replacing that day's earlier one."""
    days = raw.groupBy(utc_date("loaded_at").alias("load_day")).agg(F.hll_sketch_agg("movie_id", precision).alias("sketch"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(table_dir)


def coverage_from_summaries(spark: SparkSession, table_dir: str, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct movies loaded in the ``days`` that end with each load day, from the stored sketches alone."""
    stored = spark.read.parquet(table_dir).select(F.col("load_day").cast("date").alias("load_day"), "sketch")
    # Each day's sketch goes to the periods that it lies in; those ending on days without a load are left out.
    lengths = F.array(*[F.lit(p) for p in periods])
    reached = stored.select("sketch", "load_day", F.explode(lengths).alias("days"))
    reached = reached.select("sketch", "days", F.explode(F.expr("transform(sequence(0, days - 1), i -> date_add(load_day, i))")).alias("load_day"))
    merged = reached.join(stored.select("load_day"), "load_day", "left_semi").groupBy("load_day", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("load_day", "days", F.hll_sketch_estimate("sketch").alias("approx_movies"))


def catalog_coverage_approx(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Approximate distinct movies that the loads of the last 1, 7 and 28 days covered."""
    table_dir = table_dir or fresh_folder(spark, "catalog_coverage_approx")
    store_day_summaries(catalog.raw_catalog(spark, folder), table_dir)
    return coverage_from_summaries(spark, table_dir)
