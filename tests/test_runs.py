"""Benchmark records: log extraction, JSON records, summaries and Amdahl fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.operators import runs as R
from reelstat.plans import benchmarks

RUN_SCHEMA = "run_id bigint, job_id bigint, workload string, engine string, executors int, run_number int, seconds double, result_rows bigint"


def test_extract_results_last_line_wins(spark):
    # Made-up driver log lines: a BOM, a trailing carriage return, two result lines,
    # a cut-off record, a job without any result line and a repeated line.
    lines = [
        (1, 1, "\ufeffINFO start"),
        (1, 2, 'A3_RESULT_JSON={"engine": "pyspark", "executors": 1, "runs_seconds": [3.0, 1.0], "average_seconds": 2.0, "result_rows": 44}'),
        (1, 3, 'INFO A3_RESULT_JSON={"engine": "pandas", "executors": 0, "runs_seconds": [1.5], "average_seconds": 1.5, "result_rows": 10}\r'),
        (1, 3, 'INFO A3_RESULT_JSON={"engine": "pandas", "executors": 0, "runs_seconds": [1.5], "average_seconds": 1.5, "result_rows": 10}\r'),
        (2, 1, 'A3_RESULT_JSON={"engine": "pyspark", "executors": 2, "runs_seco'),
        (2, 2, "INFO stopped"),
        (5, 1, 'A3_RESULT_JSON={"engine": "pyspark", "exec}'),
        (6, 1, "A3_RESULT_JSON={'engine': 'pyspark', 'executors': 1}"),
        (3, 1, "INFO nothing here"),
        (4, 5, 'A3_RESULT_JSON={"engine": "pyspark"} tail'),
        (4, 2, 'A3_RESULT_JSON={"engine": "x", "executors": 2.5}'),
    ]
    df = spark.createDataFrame(lines, "job_id bigint, line_no bigint, line string")
    got = {r.job_id: r for r in R.extract_results(df).collect()}
    assert got[1].found and got[1].parsed and got[1].engine == "pandas" and got[1].runs_seconds == [1.5]
    assert got[2].found is False and got[2].parsed is False and got[2].engine is None
    assert got[5].found is True and got[5].parsed is False and got[5].engine is None
    assert got[3].found is False and got[3].parsed is False
    assert got[6].found is True and got[6].parsed is False
    assert got[4].found and got[4].parsed and got[4].engine == "pyspark" and got[4].executors is None


def test_published_figures_are_reproduced(spark):
    # The nine published run times of one benchmark (pandas, one and two executors),
    # rounded to milliseconds, so derived ratios agree with the published ones to ~1e-4.
    times = {("pandas", 0): [0.621, 0.513, 0.513], ("pyspark", 1): [9.556, 2.405, 1.528], ("pyspark", 2): [10.074, 3.499, 1.668]}
    rows = []
    run_id = 0
    for job, ((engine, n), secs) in enumerate(times.items(), start=1):
        for number, s in enumerate(secs, start=1):
            run_id += 1
            rows.append((run_id, job, "genre_stats_minimal", engine, n, number, s, 44))
    runs = spark.createDataFrame(rows + rows[:1], RUN_SCHEMA)
    summary = R.summarize_runs(runs)
    speed = {(r.engine, r.executors): r for r in R.speedup(summary).collect()}
    assert speed[("pandas", 0)].average_seconds == pytest.approx(0.549, abs=1e-3)
    assert speed[("pyspark", 1)].average_seconds == pytest.approx(4.496333, abs=1e-5)
    assert speed[("pyspark", 2)].speedup_vs_baseline == pytest.approx(0.108145, abs=2e-4)
    assert speed[("pyspark", 1)].label == "PySpark (1 executor)" and speed[("pandas", 0)].label == "Pandas"
    fit = R.amdahl(R.speedup(summary)).first()
    assert fit.speedup == pytest.approx(0.885064, abs=1e-4)
    assert fit.parallel_fraction == 0.0 and fit.theoretical_speedup == 1.0
    assert summary.filter(F.col("job_id") == 1).first().runs == 3


@pytest.mark.parametrize("t1, t2, f", [(10.0, 6.0, 0.8), (10.0, 4.0, 1.0), (10.0, 12.0, 0.0), (10.0, 0.0, None), (None, 5.0, None)])
def test_amdahl_clamps(spark, t1, t2, f):
    rows = [("w", "pyspark", 1, t1), ("w", "pyspark", 2, t2)]
    df = spark.createDataFrame(rows, "workload string, engine string, executors int, average_seconds double")
    fit = R.amdahl(df).first()
    if f is None:
        assert fit.speedup is None and fit.parallel_fraction is None and fit.theoretical_speedup is None
    else:
        assert fit.parallel_fraction == pytest.approx(f)
        assert fit.theoretical_speedup == pytest.approx(1 / ((1 - f) + f / 2))


def test_run_summary_failed_runs(spark):
    rows = [(1, 9, "w", "pyspark", 1, 1, None, None), (2, 9, "w", "pyspark", 1, 2, 2.0, 5), (3, 9, "w", "pyspark", 1, 3, 4.0, None)]
    s = R.summarize_runs(spark.createDataFrame(rows, RUN_SCHEMA)).first()
    assert s.runs == 3 and s.runs_seconds == [2.0, 4.0] and s.average_seconds == 3.0 and s.result_rows is None


def test_json_scan_and_union_agree(spark, sf):
    scanned = {r.file_id: r for r in benchmarks.result_json_scan(spark, sf).filter("parsed").collect()}
    union = {r.file_id: r for r in benchmarks.run_records_union(spark, sf).filter(F.col("source") == "json").collect()}
    assert set(scanned) == set(union)
    for k in scanned:
        assert scanned[k].runs_seconds == union[k].runs_seconds


def test_run_log_extract_one_row_per_job(spark, sf):
    out = benchmarks.run_log_extract(spark, sf)
    jobs = spark.read.parquet(f"{sf}/job_logs.parquet").select("job_id").distinct().count()
    assert out.count() == jobs == out.select("job_id").distinct().count()


def test_genre_benchmark_run_record(spark, sf, tmp_path):
    rec = benchmarks.genre_benchmark_run(spark, sf, str(tmp_path)).first()
    assert rec.engine == "pyspark" and len(rec.runs_seconds) == 3 and all(s > 0 for s in rec.runs_seconds)
    assert rec.average_seconds == pytest.approx(sum(rec.runs_seconds) / 3)
    written = spark.read.json(str(tmp_path / "record")).first()
    assert written.result_rows == rec.result_rows


def test_benchmark_summary_writes_and_skips(spark, sf, tmp_path):
    out = benchmarks.benchmark_summary(spark, sf, str(tmp_path))
    assert out.count() == spark.read.parquet(f"{sf}/result_files.parquet").select(F.split("path", "/").getItem(1)).distinct().count()
    assert (tmp_path / "skipped").exists()


def _python_record(text):
    import json

    try:
        rec = json.loads(text)
    except ValueError:
        return None
    return rec if isinstance(rec, dict) else None


def test_run_records_union_brute_force(spark, sf):
    import re

    got = {r.file_id: r for r in benchmarks.run_records_union(spark, sf).collect()}
    want = {}
    for f in spark.read.parquet(f"{sf}/result_files.parquet").collect():
        body = f.content[1:] if f.content.startswith("\ufeff") else f.content
        if f.path.lower().endswith(".json"):
            rec, source = _python_record(body), "json"
        else:
            found = re.findall(r"A3_RESULT_JSON=(\{[^\n]*\})", body)
            rec, source = (_python_record(found[-1]) if found else None), "log"
        if rec is not None:
            want[f.file_id] = (f.job_id, source, rec.get("engine"), rec.get("runs_seconds"), rec.get("result_rows"))
    assert {k: (r.job_id, r.source, r.engine, r.runs_seconds, r.result_rows) for k, r in got.items()} == want


def test_benchmark_summary_brute_force(spark, sf, tmp_path):
    import re
    from collections import defaultdict

    groups = defaultdict(lambda: defaultdict(list))
    for f in spark.read.parquet(f"{sf}/result_files.parquet").collect():
        body = f.content[1:] if f.content.startswith("\ufeff") else f.content
        if f.path.lower().endswith(".json"):
            rec = _python_record(body)
        else:
            tails = re.findall(r"A3_RESULT_JSON=((?:(?!A3_RESULT_JSON=)[^\n])*)", body)
            cut = re.match(r"^([^\n]*\})", tails[-1]) if tails else None
            rec = _python_record(cut.group(1)) if cut else None
        if rec is None or rec.get("average_seconds") is None:
            continue
        workload = f.path.split("/")[1]
        key = "pandas" if rec.get("engine") == "pandas" else (rec.get("engine"), rec.get("executors"))
        groups[workload][key].append(rec["average_seconds"])
    got = {r.workload: r for r in benchmarks.benchmark_summary(spark, sf, str(tmp_path)).collect()}
    for workload, g in groups.items():
        mean = lambda k: (sum(g[k]) / len(g[k])) if g.get(k) else None
        assert got[workload].pandas_seconds == pytest.approx(mean("pandas")) if mean("pandas") else got[workload].pandas_seconds is None
        assert got[workload].spark1_seconds == pytest.approx(mean(("pyspark", 1))) if mean(("pyspark", 1)) else got[workload].spark1_seconds is None
        assert got[workload].spark2_seconds == pytest.approx(mean(("pyspark", 2))) if mean(("pyspark", 2)) else got[workload].spark2_seconds is None


def test_strict_extraction_raises_on_missing_record(spark):
    lines = spark.createDataFrame([(1, 1, "INFO no record")], "job_id bigint, line_no bigint, line string")
    with pytest.raises(ValueError):
        R.extract_results(lines, strict=True)


def test_outlier_jobs_brute_force(spark, sf):
    import statistics

    pdf = spark.read.parquet(f"{sf}/bench_runs.parquet").toPandas().drop_duplicates("run_id")
    warm = pdf[(pdf["run_number"] >= 2) & pdf["seconds"].notna()]
    per_job = warm.groupby(["workload", "engine", "executors", "job_id"])["seconds"].mean().reset_index()
    got = {r.job_id for r in benchmarks.run_outlier_jobs(spark, sf).collect()}
    clear_in, clear_out = set(), set()
    for _, g in per_job.groupby(["workload", "engine", "executors"]):
        values = sorted(g["seconds"])
        lo, hi = values[(len(values) - 1) // 2], values[len(values) // 2]
        for job, s in zip(g["job_id"], g["seconds"]):
            if s > 1.25 * hi:
                clear_in.add(job)
            if s <= 1.25 * lo:
                clear_out.add(job)
    assert clear_in <= got and not (got & clear_out)
    assert got


def test_latest_record_of_each_job(spark, tmp_path):
    # Made-up records: job 1 has a file at the time of its log line, job 2 only a cut-off
    # log record, job 3 only an older file, job 4 only measured runs.
    record = lambda rows: '{"engine":"pyspark","executors":1,"runs_seconds":[2.0,1.0],"average_seconds":1.5,"result_rows":%d}' % rows
    lines = [(1, 1, "A3_RESULT_JSON=" + record(10), "2026-01-02"), (2, 1, "A3_RESULT_JSON={cut}", "2026-01-02"), (3, 1, "A3_RESULT_JSON=" + record(30), "2026-01-02")]
    files = [(5, 1, "r/a.json", record(11), "2026-01-02"), (6, 1, "r/b.JSON", record(12), "2026-01-02"), (7, 3, "l/c.log", "A3_RESULT_JSON=" + record(31), "2026-01-01"), (8, None, "r/d.json", record(1), "2026-01-03")]
    log = spark.createDataFrame(lines, "job_id bigint, line_no bigint, line string, logged_at string")
    stored = spark.createDataFrame(files, "file_id bigint, job_id bigint, path string, content string, written_at string")
    runs = spark.createDataFrame([(1, 100), (1, 100), (1, 101), (4, 102)], "job_id bigint, run_id bigint")
    got = {r.job_id: (r.measured_runs, r.source, r.result_rows) for r in benchmarks.job_records_of(log, stored, runs).collect()}
    assert got == {1: (2, "json", 12), 2: (0, None, None), 3: (0, "driver_log", 30), 4: (1, None, None)}


def test_run_records_from_json_and_log_paths(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"engine":"pandas","result_rows":7}')
    (tmp_path / "b.log").write_text('start\nA3_RESULT_JSON={"engine":"pyspark","result_rows":8}\nend\n')
    (tmp_path / "c.log").write_text("no result\n")
    got = benchmarks.run_records_at(spark, str(tmp_path)).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.source, r.engine, r.result_rows) for r in got) == [("a.json", "json", "pandas", 7), ("b.log", "log", "pyspark", 8)]
