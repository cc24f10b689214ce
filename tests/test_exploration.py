"""Dependencies, keywords, coverage sketches and speedup intervals, compared with plain counts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from reelstat.operators.dependencies import dependencies
from reelstat.operators.resampling import speedup_interval
from reelstat.plans import benchmarks, catalog, jobs


def plain_dependencies(rows: list[tuple], columns: list[str]) -> dict:
    want = {}
    for size in (1, 2):
        for chosen in itertools.combinations(range(len(columns)), size):
            for dependent in set(range(len(columns))) - set(chosen):
                groups = defaultdict(Counter)
                for r in rows:
                    if None not in [r[c] for c in chosen]:
                        groups[tuple(r[c] for c in chosen)][r[dependent]] += 1
                repeated = [g for g in groups.values() if g.total() > 1]
                total, wrong = sum(g.total() for g in repeated), sum(g.total() - max(g.values()) for g in repeated)
                want["+".join(columns[c] for c in chosen), columns[dependent]] = (total, wrong, wrong / total if total else None)
    return want


def test_dependencies_match_plain_counts(spark):
    rng = random.Random(1)
    columns = ["a", "b", "c", "d"]
    rows = [(i // 2, rng.choice(["x", "y", "", None]), rng.choice([1, 2, None]), f"{i // 5}") for i in range(60)]
    rows += rows[:7]
    table = spark.createDataFrame(rows, "a int, b string, c int, d string")
    want = plain_dependencies(rows, columns)
    assert {(r[0], r[1]): tuple(r)[2:] for r in dependencies(table, columns).collect()} == want


def test_dependencies_with_common_and_rare_values(spark, monkeypatch):
    monkeypatch.setattr("reelstat.operators.dependencies.GROUP_ROWS", 300)
    rng = random.Random(2)
    some = lambda n: rng.choice([None, 0, 0, 1, rng.randrange(n), rng.randrange(n)])
    rows = [(some(400), some(90), some(900), some(12), i // 3) for i in range(1500)]
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int").repartition(5)
    assert {(r[0], r[1]): tuple(r)[2:] for r in dependencies(table, columns).collect()} == plain_dependencies(rows, columns)


def test_catalog_dependencies(spark, sf):
    got = {(r.determinant, r.dependent): r.violating_rows for r in catalog.catalog_dependencies(spark, sf).collect()}
    assert len(got) == 605
    assert all(got[f"movie_id+{c}", "year"] <= got["movie_id", "year"] for c in ("title", "genres", "summary"))


def test_genre_keywords(spark, sf):
    movies = [m for m in catalog.analytic_catalog(spark, sf, ["movie_id", "genres", "summary"]).collect() if m.summary is not None]
    having, sizes, per_genre = Counter(), Counter(), defaultdict(Counter)
    for m in movies:
        pairs = {a + b for a, b in zip(m.summary, m.summary[1:]) if "一" <= a <= "鿿" and "一" <= b <= "鿿"}
        having.update(pairs)
        for genre in {g.strip(" ") for g in m.genres.split("/")} - {"", "Unknown"}:
            sizes[genre] += 1
            per_genre[genre].update(pairs)
    want = []
    for genre, counts in per_genre.items():
        score = lambda p, n: Decimal(n / sizes[genre] * math.log(len(movies) / having[p])).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        best = sorted((-float(score(p, n)), p, n) for p, n in counts.items())[:10]
        want += [(genre, i, p, n, -s) for i, (s, p, n) in enumerate(best, 1)]
    assert sorted(map(tuple, catalog.genre_keywords(spark, sf).collect())) == sorted(want)


def test_coverage_comes_from_stored_days(spark, sf, tmp_path):
    raw = catalog.raw_catalog(spark, sf)
    loads = {(r.loaded_at.date(), r.movie_id) for r in raw.selectExpr("loaded_at", "movie_id").collect()}
    days = sorted({d for d, _ in loads})
    table = str(tmp_path / "days")
    for _ in range(2):  # a day loaded again changes nothing
        jobs.store_day_summaries(raw, table)
    got = jobs.coverage_from_summaries(spark, table).collect()
    assert len(got) == 3 * len(days)
    for r in got:
        exact = len({m for d, m in loads if m is not None and r.load_day - dt.timedelta(days=r.days) < d <= r.load_day})
        assert abs(r.approx_movies - exact) <= max(2, 0.05 * exact)


def test_speedup_interval_is_close_to_many_resamples_and_repeatable(spark):
    rng = np.random.default_rng(0)
    ours, theirs = rng.lognormal(1, 0.4, 25), rng.lognormal(2, 0.3, 40)
    rows = [(i, "w", "pyspark", 2, float(x)) for i, x in enumerate(ours)] + [(100 + i, "w", "pandas", 0, float(x)) for i, x in enumerate(theirs)]
    rows += [(200 + i, "w", "pyspark", 4, 1.0) for i in range(3)] + [(300, "alone", "pyspark", 1, 2.0), (301, "alone", "pyspark", 1, None)]
    schema = "job_id long, workload string, engine string, executors int, average_seconds double"
    first, again = ({(r[0], r[1]): tuple(r)[2:] for r in speedup_interval(spark.createDataFrame(t, schema).repartition(n)).collect()} for t, n in ((rows, 1), (rows[::-1], 5)))
    assert first.keys() == again.keys() and all(np.allclose(np.array(first[k], float), np.array(again[k], float), rtol=1e-12, equal_nan=True) for k in first)
    draw = lambda x: x[rng.integers(0, len(x), (200_000, len(x)))].mean(1)
    low, high = np.quantile(draw(theirs) / draw(ours), [0.025, 0.975])
    jobs_, speedup, got_low, got_high = first["w", 2]
    assert (jobs_, round(speedup, 9)) == (25, round(theirs.mean() / ours.mean(), 9))
    assert abs(got_low - low) < 0.1 * (high - low) and abs(got_high - high) < 0.1 * (high - low)
    assert first["w", 4][2:] == (None, None) and first["alone", 1] == (1, None, None, None)


def test_speedup_interval_of_the_runs(spark, sf):
    speedups = {(r.workload, r.executors): r.speedup_vs_baseline for r in benchmarks.run_speedup(spark, sf).collect() if r.engine == "pyspark"}
    for r in benchmarks.run_speedup_interval(spark, sf).collect():
        assert r.speedup is None or abs(r.speedup - speedups[r.workload, r.executors]) < 1e-9
        assert r.speedup_low is None or r.speedup_low < r.speedup < r.speedup_high
