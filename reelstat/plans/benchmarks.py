"""Benchmark bookkeeping over ``bench_runs``, ``job_logs`` and ``result_files``.

These jobs turn raw timing rows, driver logs and result documents into per-job records,
per-configuration speedups and Amdahl fits, for any number of workloads at once.
"""

from __future__ import annotations

import json
import logging
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.parsing import strip_bom
from reelstat.operators import runs as R
from reelstat.plans import catalog
from reelstat.operators.resampling import speedup_interval
from reelstat.session import executor_count, fresh_folder, write_once
from reelstat.sources import run_records as rr
from reelstat.sources.files import read_documents
from reelstat.sources.tables import read_table

log = logging.getLogger(__name__)


def run_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per job in ``job_logs``: the record of its last result line (largest line_no)."""
    return R.extract_results(read_table(spark, folder, "job_logs").select("job_id", "line_no", "line"))


def result_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run records of the ``.json`` files in ``result_files`` (suffix in any case)."""
    files = read_table(spark, folder, "result_files").select("file_id", "path", "content")
    docs = files.filter(rr.is_json_path("path")).select("file_id", strip_bom("content").alias("_rec"))
    return R.finish_records(docs, ["file_id"])


def run_records_of(files: DataFrame, keep: Sequence[str] = ("file_id", "job_id")) -> DataFrame:
    """Parsed records of result files: JSON documents whole, log files by their last result
    line. Files without a parsable record give no row."""
    body = strip_bom("content")
    text = F.when(rr.is_json_path("path"), body).otherwise(rr.last_text_record(body))
    source = F.when(rr.is_json_path("path"), F.lit("json")).otherwise(F.lit("log"))
    parsed = files.select(*keep, source.alias("source"), rr.parse_record(text).alias("_r"))
    return parsed.filter(F.col("_r").isNotNull()).select(*keep, "source", *rr.record_columns("_r"))


def run_records_union(spark: SparkSession, folder: str) -> DataFrame:
    """Run records of all result files, JSON documents and log files alike."""
    files = read_table(spark, folder, "result_files").select("file_id", "job_id", "path", "content")
    return run_records_of(files)


def run_records_at(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Run records of the JSON documents and log files at ``paths``, with each file's path."""
    return run_records_of(read_documents(spark, paths), keep=("path",))


def job_records_of(lines: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job of any of the three tables: its measured runs and its latest run record.

    A record comes from the job's last result line or from a result file. At equal times
    files go before driver logs, then larger file ids. A job that left none has a null
    ``source``.
    """
    rank = lambda at, file_id, source: F.struct(at.alias("at"), file_id.isNotNull().alias("from_file"), file_id.alias("file_id"), source.alias("source"), *rr.RECORD_FIELDS)
    results = lines.select("job_id", "line_no", "logged_at", rr.line_record("line").alias("text"))
    found = F.when(F.col("text").isNotNull(), F.col("line_no"))
    logged = results.groupBy("job_id").agg(F.max_by(F.struct("text", "logged_at"), found).alias("last"))
    logged = logged.select("job_id", "last.logged_at", rr.parse_record("last.text").alias("r"))
    logged = logged.select("job_id", "logged_at", F.col("r").isNotNull().alias("parsed"), *rr.record_columns("r"))
    from_logs = F.when(F.col("parsed"), rank(F.col("logged_at"), F.lit(None).cast("bigint"), F.lit("driver_log")))
    from_files = rank(F.col("written_at"), F.col("file_id"), F.col("source"))
    no_run = F.lit(None).cast("bigint").alias("run_id")

    records = logged.select("job_id", no_run, from_logs.alias("record"))
    stored = run_records_of(files, keep=("file_id", "job_id", "written_at")).select("job_id", no_run, from_files.alias("record"))
    others = files.select("job_id", no_run).unionByName(runs.select("job_id", "run_id"))
    every = records.unionByName(stored).unionByName(others, allowMissingColumns=True).filter("job_id is not null")
    jobs = every.groupBy("job_id").agg(F.count_distinct("run_id").alias("measured_runs"), F.max("record").alias("r"))
    return jobs.select("job_id", "measured_runs", "r.source", *rr.record_columns("r"))


def benchmark_job_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark job's latest run record from driver logs and result files together."""
    lines = read_table(spark, folder, "job_logs")
    return job_records_of(lines, read_table(spark, folder, "result_files"), read_table(spark, folder, "bench_runs"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark job: run count, timings in run order, their mean and the last run's rows."""
    return R.summarize_runs(read_table(spark, folder, "bench_runs"))


def run_speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per workload and configuration: mean time and speedup over the pandas baseline."""
    return R.speedup(run_summary(spark, folder))


def amdahl_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per workload: one-to-two-executor speedup, parallel fraction and Amdahl prediction."""
    return R.amdahl(run_speedup(spark, folder))


def scaling_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per workload and executor count: speedup over one executor and implied fraction."""
    return R.scaling_curve(run_speedup(spark, folder))


def run_warm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: jobs, mean cold and warm run times and their ratio."""
    return R.warm_summary(read_table(spark, folder, "bench_runs"))


def summary_records_of(files: DataFrame) -> DataFrame:
    """Records for the benchmark summary, with the workload (second path segment) and a
    ``usable`` flag; log files take their last complete result line."""
    body = strip_bom("content")
    text = F.when(rr.is_json_path("path"), body).otherwise(rr.last_text_record(body))
    rec = rr.parse_record(text)
    return files.select(
        "file_id",
        "path",
        F.split("path", "/", -1).getItem(1).alias("workload"),
        rec.alias("_r"),
    ).select("file_id", "path", "workload", F.col("_r").isNotNull().alias("usable"), *rr.record_columns("_r"))


def benchmark_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compare pandas and Spark records per workload and write the summary.

    Writes ``summary`` (UTF-8 JSON lines, non-ASCII kept, replacing earlier output) and
    ``skipped`` (files without a usable record) under ``out_dir`` and returns the summary
    read back from what was written.
    """
    out_dir = out_dir or fresh_folder(spark, "benchmark_summary")
    files = read_table(spark, folder, "result_files").select("file_id", "path", "content")
    records = summary_records_of(files)
    summary = R.benchmark_summary(records.filter("usable"))
    summary_path = os.path.join(out_dir, "summary")
    summary.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(summary_path)
    skipped = records.filter(~F.col("usable")).select("file_id", "path")
    skipped.write.mode("overwrite").json(os.path.join(out_dir, "skipped"))
    written = spark.read.schema(summary.schema).json(summary_path)
    log.info("benchmark summary written to %s", summary_path)
    return written


def genre_benchmark_run(spark: SparkSession, folder: str, out_dir: str | None = None, runs: int = 3) -> DataFrame:
    """Time the minimal genre query ``runs`` times, from reading the table to collecting.

    Emits the run record as an ``A3_RESULT_JSON=`` log line, writes it as a UTF-8 JSON
    document under ``out_dir`` and returns it as a one-row DataFrame.
    """
    seconds: list[float] = []
    sizes: list[int] = []
    for _ in range(runs):
        start = time.perf_counter()
        rows = catalog.genre_stats_minimal(spark, folder).collect()
        seconds.append(time.perf_counter() - start)
        sizes.append(len(rows))
    record = {
        "engine": "pyspark",
        "executors": executor_count(spark),
        "runs_seconds": seconds,
        "average_seconds": sum(seconds) / len(seconds),
        "result_rows": sizes[-1],
    }
    line = rr.RESULT_MARKER + json.dumps(record, ensure_ascii=False)
    print(line)
    log.info(line)
    out_dir = out_dir or fresh_folder(spark, "genre_benchmark_run")
    df = spark.createDataFrame([record], rr.RUN_RECORD_SCHEMA)
    df.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "record"))
    return df


def run_outlier_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark jobs whose warm runs are more than 25 % slower than their configuration's
    median job, to spot noisy or misconfigured submissions."""
    return R.outlier_jobs(read_table(spark, folder, "bench_runs"))


def run_speedup_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Speedup over pandas per workload and executors, with its 95 % interval from resampled jobs."""
    return speedup_interval(write_once(run_summary(spark, folder), "run-summary"))


def driver_log_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Start-up time, lost tasks and printed run times of every benchmark job, from its driver log.

    Writes the report and, as ``unrecorded``, the jobs that ran but left no result record.
    """
    out_dir = out_dir or fresh_folder(spark, "driver_log_report")
    R.log_report(read_table(spark, folder, "job_logs")).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    report = spark.read.parquet(os.path.join(out_dir, "report"))
    unrecorded = report.filter((F.size("runs_seconds") > 0) & ~F.col("has_record"))
    unrecorded.write.mode("overwrite").parquet(os.path.join(out_dir, "unrecorded"))
    return report
