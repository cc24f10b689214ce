"""Latency levels, client bursts and load against latency, compared with plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from reelstat.operators import bursts
from reelstat.operators.levels import find_levels, noise_price
from reelstat.operators.requests import load_latency
from reelstat.plans import load_tests, streams
from reelstat.streaming import jobs
from tests.test_streaming import arrive, stage


def cheapest_division(values: list[float], price: float) -> list[int]:
    """Tries every division."""
    best = None
    for count in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), count):
            edges = [0, *cuts, len(values)]
            cost = sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + price * (count + 1)
            found = (round(cost, 9), count, list(cuts))
            best = found if best is None or found < best else best
    return [0, *best[2]]


def test_levels_match_every_division():
    rng = random.Random(6)
    for _ in range(150):
        size = rng.randint(1, 9)
        values = [rng.choice([1.0, 1.0, 5.0, 9.0]) + rng.choice([0, 0, 0.5]) for _ in range(size)]
        price = rng.choice([noise_price(np.array(values)), 0.5, 2.0])
        assert find_levels(np.array(values), price) == cheapest_division(values, price), (values, price)
    assert find_levels(np.full(500, 0.3), 0.0) == [0]
    assert find_levels(np.repeat([1.0, 3.0, 2.0], 4000), 0.5) == [0, 4000, 8000]


def test_latency_levels_cover_each_run(spark, sf):
    got = load_tests.request_latency_levels(spark, sf).collect()
    report = {r.run_id: r.ok for r in load_tests.load_test_report(spark, sf).collect() if r.ok}
    by_run = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.run_id, r.level)):
        by_run[r.run_id].append(r)
    assert {run: sum(r.requests for r in levels) for run, levels in by_run.items()} == report
    for levels in by_run.values():
        assert [r.level for r in levels] == list(range(1, len(levels) + 1))
        assert all(a.level_start < b.level_start and a.level_start.second % 10 == 0 for a, b in zip(levels, levels[1:]))


def plain_bursts(requests: list) -> list[tuple]:
    unique = {r.request_id: r for r in requests}.values()
    clients = defaultdict(list)
    for r in unique:
        if r.ingested_at - r.finished_at <= dt.timedelta(hours=1):
            clients[r.run_id, r.client].append((r.finished_at, not (r.status and 200 <= r.status <= 299)))
    out = []
    for key, finished in clients.items():
        finished.sort()
        burst = [finished[0]]
        for item in [*finished[1:], None]:
            if item is None or item[0] - burst[-1][0] > dt.timedelta(seconds=60):
                out.append((*key, burst[0][0], burst[-1][0], len(burst), sum(f for _, f in burst)))
                burst = []
            burst.append(item)
    return sorted(out)


def test_bursts_in_batch_and_stream(spark, sf, tmp_path):
    log = spark.read.parquet(f"{sf}/http_requests.parquet")
    want = plain_bursts(log.select("request_id", "run_id", "client", "status", "finished_at", "ingested_at").collect())
    batch = bursts.merge_bursts(bursts.request_groups(bursts.on_time(log.dropDuplicates(["request_id"]))))
    assert sorted(map(tuple, batch.collect())) == want
    assert sorted(map(tuple, streams.request_client_bursts(spark, sf).collect())) == want


def test_bursts_are_written_once_across_a_restart(spark, sf, tmp_path):
    log = spark.read.parquet(f"{sf}/http_requests.parquet").withColumn("at", bursts.micros("ingested_at").cast("double"))
    want = plain_bursts(log.select("request_id", "run_id", "client", "status", "finished_at", "ingested_at").collect())
    folders = stage(log, str(tmp_path / "staged"), 4, "at")
    files, out = str(tmp_path / "files"), str(tmp_path / "out")
    arrive(spark, folders, files, 2)
    jobs.stream_client_bursts(spark, files, out)
    early = spark.read.parquet(os.path.join(out, "bursts")).drop("batch").collect()
    arrive(spark, folders, files, 4)
    assert sorted(map(tuple, jobs.stream_client_bursts(spark, files, out).collect())) == want
    assert early and set(map(tuple, early)) <= set(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_load_matches_a_count_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(120):
        begin = rng.randrange(40) / 4
        length = rng.choice([0, 0.25, 1, 6])
        rows.append((i, i % 2, start + dt.timedelta(seconds=begin), start + dt.timedelta(seconds=begin + length), rng.choice([200, 500, None]), float(length)))
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        load = sum(o[2] <= r[2] < o[3] for o in rows if o[1] == r[1] and o[0] != r[0])
        entry = want[r[1], load]
        entry[0] += 1
        entry[1] += r[4] != 200
        entry[2] += r[5]
    log = spark.createDataFrame(rows + rows[:9], "request_id long, run_id int, started_at timestamp, finished_at timestamp, status int, duration double")
    got = {(r.run_id, r.load): (r.requests, r.failed, r.avg_latency) for r in load_latency(log).collect()}
    assert got == {k: (n, failed, pytest.approx(total / n)) for k, (n, failed, total) in want.items()}
