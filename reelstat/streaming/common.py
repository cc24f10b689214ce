"""Helpers shared by the streaming jobs: file-stream sources and batch-versioned tables.

Streams read Parquet files as they land in a folder (or match a glob). Sinks are written by
``foreachBatch`` into folders named by the micro-batch id, so a micro-batch replayed after a
failure overwrites exactly its own output and nothing is written twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.session import list_subfolders

BATCH_BYTES = 1 << 30


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving at ``path`` (folder, file or glob).

    A micro-batch takes the waiting files up to ``BATCH_BYTES``, or ``max_files_per_trigger``
    files if that is given. Every micro-batch opens and commits the whole state, whatever its
    size, so a backlog of many small files should not become as many micro-batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # The file stream source takes a non-glob path as its own base path, which must be
        # a folder; a one-file glob ("[m]ovies.parquet") with the folder as base works.
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_folder(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"batch={batch_id:09d}")


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in list_subfolders(spark, table_dir) if n.startswith("batch=")]


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of all batch folders, or None."""
    ids = batch_ids(spark, table_dir)
    if not ids:
        return None
    return spark.read.parquet(*[batch_folder(table_dir, b) for b in ids])


def newest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest micro-batch that wrote it (one row per key and batch)."""
    table = spark.read.parquet(table_dir)
    rest = [c for c in table.columns if c not in (*keys, "batch")]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row"))
    return newest.select(*keys, "_row.*")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))
