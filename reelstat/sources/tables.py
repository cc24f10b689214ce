"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Callers select the columns they need; Catalyst prunes the rest from the scan and pushes
    filters into it.
    """
    return spark.read.parquet(table_path(folder, name))
