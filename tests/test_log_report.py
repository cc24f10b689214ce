"""The driver log report, compared with a reading of each log line by line."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from reelstat.plans import benchmarks


def read_log(lines: list) -> tuple:
    """``lines`` of one job, copies removed."""
    up = [r.logged_at for r in lines if "Registered executor" in r.line]
    runs = {}
    for r in sorted(lines, key=lambda r: r.line_no):
        found = re.fullmatch("﻿?(Spark|Pandas) run ([0-9]{1,9}): ([0-9]+(\\.[0-9]+)?) s\r?", r.line)
        if found:
            runs[int(found[2])] = float(found[3])
    seconds = [runs[k] for k in sorted(runs)]
    start = (min(up) - min(r.logged_at for r in lines)).total_seconds() if up else None
    return len(up), start, sum("Lost task" in r.line for r in lines), seconds, pytest.approx(sum(seconds) / len(seconds), rel=1e-12) if seconds else None


def test_report_matches_the_lines(spark, sf, tmp_path):
    jobs = defaultdict(dict)
    for r in spark.read.parquet(f"{sf}/job_logs.parquet").collect():
        jobs[r.job_id][r.line_no] = r
    parsed = {r.job_id: r.parsed for r in benchmarks.run_log_extract(spark, sf).collect()}
    got = {r.job_id: tuple(r)[1:] for r in benchmarks.driver_log_report(spark, sf, str(tmp_path)).collect()}
    assert got == {job: (*read_log(list(lines.values())), parsed[job]) for job, lines in jobs.items()}
    assert any(r[3] for r in got.values())
    unrecorded = {r.job_id for r in spark.read.parquet(str(tmp_path / "unrecorded")).collect()}
    assert unrecorded == {job for job, r in got.items() if r[3] and not r[5]}


def test_only_exact_run_lines_count(spark, tmp_path):
    lines = ["Spark run 10: 2 s", "﻿Pandas run 2: 1.5 s\r", "Spark run 2: 3.5 s", " Spark run 3: 1 s", "Spark run 4: 1. s", "Spark run 5: 1 s\n", "spark run 6: 1 s", "Spark run 1234567890: 1 s"]
    logs = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "job_id long, line_no long, line string").selectExpr("*", "timestamp'2026-03-01' logged_at")
    logs.write.parquet(str(tmp_path / "job_logs.parquet"))
    assert benchmarks.driver_log_report(spark, str(tmp_path)).first().runs_seconds == [3.5, 2.0]
