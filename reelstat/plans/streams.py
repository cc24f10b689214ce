"""Streaming jobs over the tables of a folder, each table read as an arriving file stream.

Every run uses a fresh output and checkpoint folder; pass ``out_dir`` to resume a stopped
run from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import fresh_folder
from reelstat.sources.tables import table_path
from reelstat.streaming import jobs


def catalog_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw catalog rows as a stream, emitting each movie once."""
    out_dir = out_dir or fresh_folder(spark, "catalog_stream_ingest")
    return jobs.stream_clean_catalog(spark, table_path(folder, "movies_raw"), out_dir)


def run_log_stream_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each job's result record from driver log lines read as a stream."""
    out_dir = out_dir or fresh_folder(spark, "run_log_stream_extract")
    return jobs.stream_run_log_extract(spark, table_path(folder, "job_logs"), out_dir)


def request_stream_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-run load-test summary kept up to date over a stream of request outcomes."""
    out_dir = out_dir or fresh_folder(spark, "request_stream_summary")
    return jobs.stream_request_summary(spark, table_path(folder, "http_requests"), out_dir)


def request_stream_minute_windows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-run one-minute completion windows over a request stream, late rows dropped."""
    out_dir = out_dir or fresh_folder(spark, "request_stream_minute_windows")
    return jobs.stream_minute_windows(spark, table_path(folder, "http_requests"), out_dir)


def kv_stream_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The key-value snapshot maintained from the write log read as a stream."""
    out_dir = out_dir or fresh_folder(spark, "kv_stream_snapshot")
    return jobs.stream_kv_snapshot(spark, table_path(folder, "kv_writes"), out_dir)


def request_client_bursts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each load-test client's requests grouped into bursts, over a stream of request outcomes."""
    out_dir = out_dir or fresh_folder(spark, "request_client_bursts")
    return jobs.stream_client_bursts(spark, table_path(folder, "http_requests"), out_dir)
