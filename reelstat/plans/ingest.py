"""Ingest raw catalog CSV exports (``catalog_files``) into a typed table.

The ingest is restartable and idempotent. Each run takes the files not yet listed in the
manifest, parses them once, writes valid and rejected records apart into a folder named by
the run's batch number, and only then appends the files to the manifest. A run that dies
before the manifest is written leaves its batch number unused, so the next run writes the
same folders again (overwriting the partial output) and no record is loaded twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.cleaning import REASON, CleaningSpec, classify, keep_first
from reelstat.plans.jobs import write_analyses
from reelstat.plans.presets import CATALOG_COLUMNS, NUMBER_TYPES, SCORE_RANGE, UNKNOWN_EN, YEAR_RANGE
from reelstat.session import fresh_folder, list_subfolders
from reelstat.sources.catalog_csv import scan_catalog_columns, scan_catalog_files, scan_catalog_paths
from reelstat.sources.files import read_documents
from reelstat.sources.tables import read_table

# Analytic typing for CSV records, where the id also arrives as text.
CSV_ANALYTIC = CleaningSpec(
    required=("title",),
    missing_reason="missing_title",
    defaults={"genres": UNKNOWN_EN, "countries": UNKNOWN_EN, "directors": UNKNOWN_EN},
    whole_numbers={"movie_id": "bigint", **NUMBER_TYPES},
    reals=("rating_score",),
    zero_if_null=("rating_count", "collect_count"),
    parsed_required={"movie_id": "bad_movie_id", "year": "bad_year", "rating_score": "bad_score"},
    ranges={"year": YEAR_RANGE, "rating_score": SCORE_RANGE},
    range_reasons={"year": "year_out_of_range", "rating_score": "score_out_of_range"},
    key="movie_id",
    order_by="record_no",
    output=CATALOG_COLUMNS,
)

KEYS = ("file_id", "record_no")
VALID, REJECTED = "valid", "rejected"


def catalog_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of every export file, as text fields."""
    return scan_catalog_files(read_table(spark, folder, "catalog_files"))


def catalog_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export records restricted to id, score and genres."""
    return scan_catalog_columns(read_table(spark, folder, "catalog_files"))


def classify_records(records: DataFrame) -> DataFrame:
    """Typed records with the first failed rule; malformed records fail before any other."""
    flagged = classify(records, CSV_ANALYTIC)
    reason = F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.col(REASON))
    return flagged.withColumn(REASON, reason)


def ingest_files(spark: SparkSession, files: DataFrame, table_dir: str) -> DataFrame:
    """Load files not yet ingested into ``table_dir``; return the whole valid table."""
    manifest_dir = os.path.join(table_dir, "manifest")
    done_batches = [int(name.split("=", 1)[1]) for name in list_subfolders(spark, manifest_dir) if name.startswith("batch=")]
    batch = max(done_batches, default=0) + 1
    pending = files
    if done_batches:
        ingested = spark.read.parquet(manifest_dir).select("file_id")
        pending = files.join(ingested, "file_id", "left_anti")
    if not pending.isEmpty():
        outcome = F.when(F.col(REASON).isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
        records = classify_records(scan_catalog_files(pending)).withColumn("outcome", outcome)
        records.write.mode("overwrite").partitionBy("outcome").parquet(os.path.join(table_dir, "records", f"batch={batch}"))
        # Commit: the manifest entry is written last.
        pending.select("file_id", "path").write.mode("overwrite").parquet(os.path.join(manifest_dir, f"batch={batch}"))
    return read_records(spark, table_dir, VALID).select(*KEYS, *CATALOG_COLUMNS)


def read_records(spark: SparkSession, table_dir: str, outcome: str) -> DataFrame:
    """Ingested records with one outcome; only that outcome's folders are read."""
    no_files = spark.createDataFrame([], "file_id bigint, content string")
    schema = classify_records(scan_catalog_files(no_files)).withColumn("outcome", F.lit(outcome)).schema
    records_dir = os.path.join(table_dir, "records")
    if not list_subfolders(spark, records_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(records_dir).filter(F.col("outcome") == outcome)


def quarantined_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file_id, record_no, reason`` of every record that the ingest rejected."""
    return read_records(spark, table_dir, REJECTED).select(*KEYS, F.col(REASON).alias("reason"))


def catalog_of_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """One catalog from export records: each movie keeps its first valid one by its file's
    ``exported_at``, then file and place in the file."""
    valid = classify_records(records).filter(F.col(REASON).isNull())
    times = files.groupBy("file_id").agg(F.min("exported_at").alias("exported_at"))
    arrived = valid.join(times, "file_id").withColumn("arrival", F.struct("exported_at", *KEYS))
    return keep_first(arrived.select("arrival", *CATALOG_COLUMNS), "movie_id", "arrival").select(*CATALOG_COLUMNS)


def catalog_of_files(files: DataFrame) -> DataFrame:
    """One catalog from export files (``file_id, content, exported_at``)."""
    return catalog_of_records(scan_catalog_files(files), files)


def analyse_csv_paths(spark: SparkSession, paths: str | Sequence[str], out_dir: str) -> DataFrame:
    """Clean the CSV export files at ``paths`` into one catalog and write the five analyses.

    Files may be of any size: each is read by many tasks.
    """
    catalog = catalog_of_records(scan_catalog_paths(spark, paths), read_documents(spark, paths))
    return write_analyses(spark, catalog, out_dir)


def catalog_csv_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalog of all export files of ``folder``, with its five analyses written beside it."""
    files = read_table(spark, folder, "catalog_files").select("file_id", "content", "exported_at")
    return write_analyses(spark, catalog_of_files(files), out_dir or fresh_folder(spark, "catalog_csv_analysis"))


def catalog_csv_ingest(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Ingest all export files of ``folder`` into a fresh (or given) table folder."""
    table_dir = table_dir or fresh_folder(spark, "catalog_csv_ingest")
    return ingest_files(spark, read_table(spark, folder, "catalog_files").select("file_id", "path", "content"), table_dir)
