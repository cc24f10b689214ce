"""Load-test reports over ``http_requests``: one row per request outcome of a load tester."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.timefn import MICROS_PER_SECOND, floor_micros
from reelstat.operators import requests as Q
from reelstat.operators.levels import label_levels
from reelstat.session import fresh_folder, write_once
from reelstat.sources.tables import read_table

TABLE = "http_requests"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def load_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: successes, failures, elapsed time, request rate and mean latency."""
    return Q.load_test_report(_log(spark, folder))


def load_test_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-run report and its progress checkpoints; return the report.

    Repeated requests are removed once, into a written table of the needed columns, and
    both outputs read that table instead of each shuffling the whole log by request_id.
    """
    out_dir = out_dir or fresh_folder(spark, "load_test_report")
    unique_path = os.path.join(out_dir, "unique_requests")
    columns = ["run_id", "status", "started_at", "finished_at", "duration"]
    Q.unique_requests(_log(spark, folder), columns).write.mode("overwrite").parquet(unique_path)
    unique = spark.read.parquet(unique_path)
    Q.progress(unique).write.mode("overwrite").parquet(os.path.join(out_dir, "progress"))
    Q.load_test_report(unique).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def request_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per load-test run at every 500th completed request and the last."""
    return Q.progress(_log(spark, folder))


def request_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: requests by HTTP status class and their share."""
    return Q.status_breakdown(_log(spark, folder))


def request_slowest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slowest requests of each run."""
    return Q.slowest(_log(spark, folder))


def request_pod_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and backend pod: load, successes and latency."""
    return Q.pod_summary(_log(spark, folder))


def request_inflight_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Peak concurrent requests of each run and when it was first reached."""
    return Q.inflight_peak(_log(spark, folder))


def request_minute_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and UTC minute: completed requests, successes and mean latency."""
    return Q.minute_rate(_log(spark, folder))


def request_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency of each run."""
    return Q.latency_quantiles(_log(spark, folder))


def request_distinct_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct load-tester clients per run."""
    return Q.distinct_clients_approx(_log(spark, folder))


def request_pods_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and UTC minute: completed requests and distinct answering pods."""
    return Q.pods_per_minute(_log(spark, folder))


def request_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and error text: how requests failed (timeouts, refused connections, ...)."""
    return Q.error_breakdown(_log(spark, folder))


# Reports derived from the log with repeated requests already removed, by output name.
REPORTS = {
    "report": Q.load_test_report,
    "progress": Q.progress,
    "status_breakdown": Q.status_breakdown,
    "slowest": Q.slowest,
    "pod_summary": Q.pod_summary,
    "minute_rate": Q.minute_rate,
    "pods_per_minute": Q.pods_per_minute,
    "latency_quantiles": Q.latency_quantiles,
    "inflight_peak": Q.inflight_peak,
    "error_breakdown": Q.error_breakdown,
}


def request_reports_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write every load-test report from one pass of request deduplication.

    Each report on its own removes repeated requests with a shuffle of the whole log by
    request_id. Here that happens once, into a written table of the columns the reports use,
    and every report reads it; the reports are returned as read back from ``out_dir``.
    """
    out_dir = out_dir or fresh_folder(spark, "request_reports")
    unique_path = os.path.join(out_dir, "unique_requests")
    columns = ["run_id", "client", "pod", "status", "error", "started_at", "finished_at", "duration"]
    Q.unique_requests(_log(spark, folder), columns).write.mode("overwrite").parquet(unique_path)
    unique = spark.read.parquet(unique_path)
    out = {}
    for name, report in REPORTS.items():
        path = os.path.join(out_dir, name)
        report(unique).write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def autoscaling_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: how many pods joined, how long that took, and service before and after."""
    columns = ["run_id", "pod", "status", "started_at", "finished_at", "duration"]
    return Q.autoscaling(write_once(Q.unique_requests(_log(spark, folder), columns), "unique-requests"))


def request_latency_levels(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Periods of steady latency in each load-test run, from means over intervals of ``seconds``."""
    ok = Q.unique_requests(_log(spark, folder), ["run_id", "status", "finished_at", "duration"]).filter(Q.is_ok())
    interval = F.timestamp_micros(floor_micros("finished_at", seconds * MICROS_PER_SECOND)).alias("start")
    series = ok.groupBy("run_id", interval).agg(F.count(F.lit(1)).alias("requests"), F.sum("duration").alias("total"))
    series = series.withColumn("latency", F.col("total") / F.col("requests"))
    levels = label_levels(series, ["run_id"], "start", "latency").groupBy("run_id", "level")
    return levels.agg(F.min("start").alias("level_start"), F.sum("requests").alias("requests"), (F.sum("total") / F.sum("requests")).alias("avg_latency"))


def request_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and number of other requests in flight at the start: requests, failures, mean latency."""
    return Q.load_latency(_log(spark, folder))
