"""Load-test and key-value operators against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstat.operators import keyed as K
from reelstat.operators import requests as Q
from reelstat.plans import kv_store, load_tests
from tests.compare import assert_same_rows

REQ_SCHEMA = "request_id bigint, run_id bigint, client string, pod string, status int, started_at timestamp, finished_at timestamp, duration double"


@pytest.fixture(scope="module")
def requests_pdf(spark, sf):
    df = spark.read.parquet(f"{sf}/http_requests.parquet").dropDuplicates(["request_id"])
    pdf = df.select("request_id", "run_id", "status", "pod", "started_at", "finished_at", "duration").toPandas()
    return pdf


def test_progress_brute_force(spark, sf, requests_pdf):
    got = {(r.run_id, r.completed): r for r in load_tests.request_progress(spark, sf).collect()}
    want = {}
    for run, g in requests_pdf.groupby("run_id"):
        g = g.sort_values(["finished_at", "request_id"]).reset_index(drop=True)
        ok = g["status"].between(200, 299).fillna(False).astype(int).cumsum()
        first = g["started_at"].min()
        n = len(g)
        for k in range(1, n + 1):
            if k % 500 == 0 or k == n:
                elapsed = (g["finished_at"][k - 1] - first).total_seconds()
                want[(run, k)] = (n, int(ok[k - 1]), elapsed)
    assert set(got) == set(want)
    for key, (n, ok, elapsed) in want.items():
        assert got[key].total == n and got[key].ok == ok
        assert got[key].elapsed_seconds == pytest.approx(elapsed, abs=1e-6)


def test_inflight_peak_brute_force(spark, sf, requests_pdf):
    got = {r.run_id: r for r in load_tests.request_inflight_peak(spark, sf).collect()}
    for run, g in requests_pdf.groupby("run_id"):
        starts = sorted(set(g["started_at"]))
        best, best_at = -1, None
        s = g["started_at"].values
        f = g["finished_at"].values
        for t in starts:
            t64 = pd.Timestamp(t).to_datetime64()
            level = int(((s <= t64) & (f > t64)).sum())
            if level > best:
                best, best_at = level, t
        assert got[run].peak_inflight == best
        want_at = pd.Timestamp(best_at)
        want_at = want_at.tz_convert("UTC").tz_localize(None) if want_at.tzinfo else want_at
        assert pd.Timestamp(got[run].peak_at) == want_at


def test_status_classes_and_shares(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(i, 1, "c", "p", s, t, t, 0.1) for i, s in enumerate([99, 199, 200, 299, 300, 404, 503, 600, None, None], start=1)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    got = {r.status_class: (r.requests, r.share) for r in Q.status_breakdown(df).collect()}
    assert got == {"other": (2, 0.2), "1xx": (1, 0.1), "2xx": (2, 0.2), "3xx": (1, 0.1), "4xx": (1, 0.1), "5xx": (1, 0.1), "none": (2, 0.2)}
    report = Q.load_test_report(df).first()
    assert report.requests == 10 and report.ok == 2 and report.failed == 8 and report.elapsed_seconds == 0.0 and report.rps == 0.0


def test_slowest_ties_go_to_smaller_id(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(i, 1, "c", None, None, t, t, 1.0 if i < 13 else 0.5) for i in range(1, 16)]
    got = [(r.rank, r.request_id) for r in Q.slowest(spark.createDataFrame(rows, REQ_SCHEMA)).collect()]
    assert sorted(got) == [(k, k) for k in range(1, 11)]


def test_latency_quantiles_within_rank_error(spark, sf, requests_pdf):
    got = {r.run_id: r for r in load_tests.request_latency_quantiles(spark, sf).collect()}
    for run, g in requests_pdf.groupby("run_id"):
        d = sorted(g["duration"])
        n = len(d)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            import math

            r = math.ceil(q * n)
            lo = d[max(1, math.floor(r - 0.01 * n)) - 1]
            hi = d[min(n, math.ceil(r + 0.01 * n)) - 1]
            assert lo <= getattr(got[run], name) <= hi
        assert got[run].p50 <= got[run].p95 <= got[run].p99


def test_pods_per_minute_brute_force(spark, sf, requests_pdf):
    got = {(r.run_id, r.minute): (r.completed, r.pods) for r in load_tests.request_pods_per_minute(spark, sf).collect()}
    pdf = requests_pdf.copy()
    pdf["minute"] = pdf["finished_at"].dt.floor("min")
    want = {}
    for (run, minute), g in pdf.groupby(["run_id", "minute"]):
        want[(run, pd.Timestamp(minute).to_pydatetime().replace(tzinfo=None))] = (len(g), g["pod"].dropna().nunique())
    got = {(k[0], k[1].replace(tzinfo=None)): v for k, v in got.items()}
    assert got == want


KV_SCHEMA = "seq bigint, key string, value string, client string, written_at timestamp, received_at timestamp"


def kv_rows(spark):
    t = dt.datetime(2026, 3, 14, 12, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        (1, None, None, "w", t, t),
        (2, "a", "x", "w", t + h, t + 20 * h),
        (3, "a", "", "w", t + 2 * h, t + 2 * h),
        (3, "a", "", "w", t + 2 * h, t + 2 * h),
        (4, "A", " y ", "w", t + 3 * h, t + 3 * h),
        (5, "testkey", "新", "w", t + 30 * h, t + 30 * h),
        (6, "a ", None, "w", t + 31 * h, t + 31 * h),
    ]
    return spark.createDataFrame(rows, KV_SCHEMA)


def test_replay_restart_and_stream_agree(spark, tmp_path):
    writes = kv_rows(spark)
    replay = sorted(map(tuple, K.latest_by_key(K.with_defaults(writes).select("key", "value", "seq")).collect()))
    assert replay == [("A", " y ", 4), ("a", "", 3), ("a ", "hello", 6), ("testkey", "新", 5)]
    folder = tmp_path / "tables"
    writes.write.parquet(str(folder / "kv_writes.parquet"))
    restarted = sorted(map(tuple, kv_store.kv_store_restart(spark, str(folder), str(tmp_path / "out")).select("key", "value", "seq").collect()))
    assert restarted == replay


def test_as_of_lookup_brute_force(spark):
    writes = kv_rows(spark)
    t = dt.datetime(2026, 3, 14, 12, 0, 0)
    h = dt.timedelta(hours=1)
    reads = spark.createDataFrame(
        [(1, "a", t), (2, "a", t + h), (3, "a", t + 2 * h + h / 2), (4, None, t), (5, "zzz", t + 99 * h), (6, " a", t + 99 * h), (7, None, t + 40 * h)],
        "request_id bigint, key string, read_at timestamp",
    )
    got = {r.request_id: (r.key, r.value, r.seq) for r in K.lookup_as_of(K.read_keys(reads), K.with_defaults(writes), bucket_seconds=3600).collect()}
    assert got == {
        1: ("a", None, None),
        2: ("a", "x", 2),
        3: ("a", "", 3),
        4: ("testkey", "hello", 1),
        5: ("zzz", None, None),
        6: (" a", None, None),
        7: ("testkey", "新", 5),
    }


def test_heavy_keys_within_tolerance(spark, sf):
    writes = spark.read.parquet(f"{sf}/kv_writes.parquet").dropDuplicates(["seq"]).withColumn("key", F.coalesce("key", F.lit("testkey")))
    counts = {r.key: r["count"] for r in writes.groupBy("key").count().collect()}
    n = sum(counts.values())
    got = {r.key: r.approx_writes for r in kv_store.kv_heavy_keys_approx(spark, sf).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_hit_rate_brute_force(spark, sf):
    snap = {r.key for r in kv_store.kv_store_replay(spark, sf).collect()}
    reads = spark.read.parquet(f"{sf}/kv_reads.parquet").toPandas()
    reads["key"] = reads["key"].fillna("testkey")
    got = {r.client: (r.reads, r.hits) for r in kv_store.kv_read_hit_rate(spark, sf).collect()}
    want = {c: (len(g), int(g["key"].isin(snap).sum())) for c, g in reads.groupby("client")}
    assert got == want


def test_key_history(spark):
    got = {r.key: r for r in K.key_history(K.with_defaults(kv_rows(spark))).collect()}
    assert got["a"].writes == 2 and got["a"].distinct_values == 2 and got["a"].last_value == ""
    assert got["testkey"].writes == 2 and got["testkey"].last_value == "新"


def test_minute_windows_brute_force(spark, sf, tmp_path):
    from reelstat.plans import streams

    got = {(r.run_id, r.window_start): (r.completed, r.ok, r.dropped) for r in streams.request_stream_minute_windows(spark, sf, str(tmp_path)).collect()}
    pdf = spark.read.parquet(f"{sf}/http_requests.parquet").toPandas().sort_values("ingested_at").drop_duplicates("request_id")
    pdf["window_start"] = pdf["finished_at"].dt.floor("min")
    pdf["late"] = pdf["ingested_at"] > pdf["window_start"] + pd.Timedelta(minutes=11)
    pdf["ok"] = pdf["status"].between(200, 299).fillna(False)
    want = {}
    for (run, start), g in pdf.groupby(["run_id", "window_start"]):
        counted = g[~g["late"]]
        want[(run, pd.Timestamp(start).to_pydatetime().replace(tzinfo=None))] = (len(counted), int(counted["ok"].sum()), int(g["late"].sum()))
    assert {(k[0], k[1].replace(tzinfo=None)): v for k, v in got.items()} == want


def test_distinct_clients_within_bounds(spark, sf):
    exact = {r.run_id: r.n for r in spark.read.parquet(f"{sf}/http_requests.parquet").groupBy("run_id").agg(F.countDistinct("client").alias("n")).collect()}
    approx = {r.run_id: r.approx_clients for r in load_tests.request_distinct_clients_approx(spark, sf).collect()}
    assert set(exact) == set(approx)
    for run, n in exact.items():
        assert abs(approx[run] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("plan_fn", [load_tests.request_minute_rate, kv_store.kv_store_restart])
def test_results_do_not_depend_on_session_time_zone(spark, sf, plan_fn):
    def instants(df):
        cols = [F.unix_micros(f.name).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name) for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = instants(plan_fn(spark, sf))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = instants(plan_fn(spark, sf))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_value_size_profile_brute_force(spark, sf):
    pdf = spark.read.parquet(f"{sf}/kv_writes.parquet").toPandas().drop_duplicates("seq")
    pdf["key"] = pdf["key"].fillna("testkey")
    pdf["value"] = pdf["value"].fillna("hello")
    pdf["size"] = pdf["value"].map(lambda v: len(v.encode("utf-8")))
    want = {
        k: (len(g), int((g["size"] == 0).sum()), int(((g["size"] > 0) & (g["size"] < 1024)).sum()), int((g["size"] >= 1024).sum()), int(g["size"].max()))
        for k, g in pdf.groupby("key")
    }
    got = {r.key: (r.writes, r.empty_values, r.small_values, r.large_values, r.max_value_bytes) for r in kv_store.kv_value_size_profile(spark, sf).collect()}
    assert got == want


def test_reports_job_matches_single_reports(spark, sf, tmp_path):
    written = load_tests.request_reports_job(spark, sf, str(tmp_path))
    log = spark.read.parquet(f"{sf}/http_requests.parquet")
    for name, report in load_tests.REPORTS.items():
        if name == "latency_quantiles":
            continue
        assert_same_rows(written[name].collect(), report(log).collect())
