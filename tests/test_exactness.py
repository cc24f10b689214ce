"""Cases where a rounded intermediate, a lenient parser or a dropped row would change results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelstat import session
from reelstat.functions.parsing import parse_real, parse_whole
from reelstat.operators import keyed, runs
from reelstat.operators.components import connected_components
from reelstat.operators.periods import period_trend
from reelstat.plans import catalog, kv_store
from reelstat.sources.run_records import is_json_object


def test_means_use_every_decimal_of_a_score(spark):
    df = spark.createDataFrame([(1994, 8.0049999, 1)], "year int, rating_score double, rating_count long")
    assert period_trend(df).first().avg_rating == 8.0


def test_a_number_followed_by_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("1994\n",), ("8.5\n",), ("1994 ",)], "t string")
    assert [tuple(r) for r in df.select(parse_whole("t"), parse_real("t")).collect()] == [(None, None), (None, None), (1994, 1994.0)]


def test_text_after_an_object_makes_it_invalid(spark):
    good = ['{"a":1}', ' {"a":[1,{"b":2}]} ', "{}"]
    bad = ['{"a":1}}', '{"a":1} trailing }', '{"a":1} {"b":2}', '{"a":1', "[1]", "null", "", "{'a':1}", None, '{"engine":"pandas"},{}]}', '{"engine":"pandas"},{"x":"1"}] }', '{"a":1},{"end":"1"}]}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_configurations_with_only_failed_runs_are_listed(spark):
    rows = [(1, 1, "w", "pyspark", 1, 1, None), (2, 2, "w", "pyspark", 1, 2, None), (3, 3, "w", "pandas", 0, 1, 2.0), (4, 4, "w", "pandas", 0, 2, None)]
    df = spark.createDataFrame(rows, "run_id int, job_id int, workload string, engine string, executors int, run_number int, seconds double")
    got = {r.engine: (r.jobs, r.cold_seconds, r.warm_seconds) for r in runs.warm_summary(df).collect()}
    assert got == {"pyspark": (2, None, None), "pandas": (2, 2.0, None)}


def test_replay_answers_the_reads(spark, sf, tmp_path):
    kv_store.kv_store_replay(spark, sf, str(tmp_path))
    answers = {tuple(r) for r in spark.read.parquet(str(tmp_path / "answers")).collect()}
    assert answers == {tuple(r) for r in kv_store.kv_lookup(spark, sf).collect()}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from reelstat.operators import components

    rounds = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or session.cut_lineage(df))
    order = list(range(64))
    random.Random(1).shuffle(order)
    links = [(n, g) for g, pair in enumerate(zip(order, order[1:], strict=False)) for n in pair]
    got = connected_components(spark.createDataFrame(links, "node long, group int")).collect()
    assert {(r.component, r.component_size) for r in got} == {(0, 64)}
    assert len(rounds) <= 11  # one for the links, ten rounds


def test_executors_are_counted_without_the_driver(spark):
    assert session.count_executors(spark) == 1


def test_wide_text_is_not_in_the_first_shuffle_for_repeated_ids(spark, sf):
    plan = catalog.catalog_duplicate_ids(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    narrow = [line for line in plan.splitlines() if "count(1) AS n#" in line]
    assert narrow and all("summary" not in line for line in narrow)


def test_as_of_lookup_sorts_no_values(spark):
    writes = spark.createDataFrame([("k", 1, "a", "2026-03-01 00:00:00"), ("k", 1, "a", "2026-03-01 00:00:00"), ("k", 3, "c", "2026-03-01 00:05:00")], "key string, seq long, value string, t string")
    reads = spark.createDataFrame([(1, "k", "2026-03-01 00:02:00"), (2, "k", "2026-03-02 00:00:00"), (3, "z", "2026-03-02 00:00:00")], "request_id int, key string, t string")
    found = keyed.lookup_as_of(reads.withColumn("read_at", F.to_timestamp("t")), writes.withColumn("written_at", F.to_timestamp("t")))
    assert {tuple(r) for r in found.select("request_id", "value").collect()} == {(1, "a"), (2, "c"), (3, None)}
    assert all("value" not in line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line)
