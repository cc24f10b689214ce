"""Streaming jobs: results equal the batch jobs, and a stop and restart loses or doubles nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstat.operators import keyed as K
from reelstat.operators import requests as Q
from reelstat.operators.runs import extract_results
from reelstat.plans import catalog
from reelstat.streaming import jobs as S


def stage(df, landing: str, parts: int, order: str) -> list[str]:
    """Split ``df`` into ``parts`` Parquet files by ``order`` ranges, written one at a time
    so that they arrive in order; returns the file folders."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    folders = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        path = os.path.join(landing, f"part-{i:03d}")
        df.filter(cond).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def arrive(spark, folders, landing_files: str, upto: int):
    """Copy the first ``upto`` staged files into the watched folder, stamping them one
    second apart so the file source sees them in arrival order."""
    os.makedirs(landing_files, exist_ok=True)
    base = 1_700_000_000
    for i, folder in enumerate(folders[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                target = os.path.join(landing_files, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    with open(os.path.join(folder, name), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())
                    os.utime(target, (base + i, base + i))


@pytest.fixture
def landing(tmp_path):
    return tmp_path


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_catalog_stream_restart(spark, sf, landing):
    raw = spark.read.parquet(f"{sf}/movies_raw.parquet")
    folders = stage(raw, str(landing / "staged"), 4, "src_row")
    watched = str(landing / "incoming")
    out = str(landing / "out")
    arrive(spark, folders, watched, 2)
    S.stream_clean_catalog(spark, watched, out)
    arrive(spark, folders, watched, 4)
    result = S.stream_clean_catalog(spark, watched, out)
    assert rows(result) == rows(catalog.analytic_catalog_of(raw))


def test_catalog_stream_remembers_movies_without_its_output(spark, sf, landing):
    raw = catalog.raw_catalog(spark, sf)
    middle = raw.agg(F.avg("src_row")).first()[0]
    early, late = raw.filter(F.col("src_row") <= middle), raw.filter(F.col("src_row") > middle)
    watched, out = str(landing / "arriving"), str(landing / "kept")
    early.repartition(3).write.parquet(watched)
    first = S.stream_clean_catalog(spark, watched, out, max_files_per_trigger=10)
    emitted = rows(first)
    assert emitted == rows(catalog.analytic_catalog_of(early))
    # Replace what was written by an empty table: only the state still knows these movies.
    spark.createDataFrame([], first.schema).write.mode("overwrite").parquet(f"{out}/rows/batch=000000000")
    late.repartition(2).write.mode("append").parquet(watched)
    again = S.stream_clean_catalog(spark, watched, out, max_files_per_trigger=10)
    assert sorted(emitted + rows(again), key=repr) == sorted(rows(catalog.analytic_catalog_of(raw)), key=repr)


def test_log_stream_restart(spark, sf, landing):
    logs = spark.read.parquet(f"{sf}/job_logs.parquet")
    folders = stage(logs, str(landing / "staged"), 3, "line_no")
    watched = str(landing / "incoming")
    out = str(landing / "out")
    arrive(spark, folders, watched, 1)
    S.stream_run_log_extract(spark, watched, out)
    arrive(spark, folders, watched, 3)
    result = S.stream_run_log_extract(spark, watched, out)
    assert rows(result) == rows(extract_results(logs))


def test_request_streams_restart(spark, sf, landing):
    log = spark.read.parquet(f"{sf}/http_requests.parquet")
    # Copies of a request may arrive in different files.
    folders = stage(log.unionByName(log.limit(200)), str(landing / "staged"), 3, "request_id")
    watched = str(landing / "incoming")
    arrive(spark, folders, watched, 2)
    S.stream_request_summary(spark, watched, str(landing / "summary"))
    S.stream_minute_windows(spark, watched, str(landing / "windows"))
    arrive(spark, folders, watched, 3)
    summary = S.stream_request_summary(spark, watched, str(landing / "summary"))
    got = {r.run_id: r for r in summary.collect()}
    want = {r.run_id: r for r in Q.load_test_report(log).collect()}
    assert set(got) == set(want)
    for k in want:
        assert (got[k].requests, got[k].ok, got[k].failed) == (want[k].requests, want[k].ok, want[k].failed)
        assert got[k].elapsed_seconds == pytest.approx(want[k].elapsed_seconds)
        assert got[k].avg_latency == pytest.approx(want[k].avg_latency)
    windows = S.stream_minute_windows(spark, watched, str(landing / "windows"))
    totals = windows.agg(F.sum("completed"), F.sum("dropped")).first()
    assert totals[0] + totals[1] == log.select("request_id").distinct().count()
    assert totals[1] > 0


def test_kv_stream_restart(spark, sf, landing):
    writes = spark.read.parquet(f"{sf}/kv_writes.parquet")
    folders = stage(writes, str(landing / "staged"), 3, "seq")
    watched = str(landing / "incoming")
    out = str(landing / "out")
    # Newer writes arrive first: later files must not be undone by earlier ones.
    arrive(spark, list(reversed(folders)), watched, 1)
    S.stream_kv_snapshot(spark, watched, out)
    arrive(spark, list(reversed(folders)), watched, 3)
    result = S.stream_kv_snapshot(spark, watched, out)
    want = K.latest_by_key(K.with_defaults(writes).select("key", "value", "seq"))
    assert rows(result.select("key", "value", "seq")) == rows(want)


def test_request_summary_with_bounded_dedupe_state(spark, sf, landing):
    log = spark.read.parquet(f"{sf}/http_requests.parquet")
    # Files arrive in ingested_at order, as the bounded-state mode requires.
    staged = log.withColumn("ingested_at_us", F.unix_micros("ingested_at"))
    folders = stage(staged, str(landing / "staged"), 3, "ingested_at_us")
    watched = str(landing / "incoming")
    arrive(spark, folders, watched, 3)
    summary = S.stream_request_summary(spark, watched, str(landing / "summary"), dedupe_horizon="6 hours")
    got = {r.run_id: (r.requests, r.ok, r.failed) for r in summary.collect()}
    want = {r.run_id: (r.requests, r.ok, r.failed) for r in Q.load_test_report(log).collect()}
    assert got == want
