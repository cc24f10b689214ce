"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from reelstat.plans import benchmarks, catalog, kv_store, load_tests, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = [
    catalog.genre_stats,
    catalog.country_stats,
    catalog.genre_decade_matrix,
    catalog.genre_top3,
    catalog.above_genre_mean,
    catalog.above_decade_mean,
    catalog.genre_pairs,
    catalog.catalog_quarantine,
    catalog.catalog_duplicate_ids,
    catalog.missing_profile,
    catalog.cleaning_audit,
    benchmarks.run_log_extract,
    benchmarks.run_summary,
    benchmarks.run_speedup,
    benchmarks.amdahl_fit,
    load_tests.request_progress,
    load_tests.request_inflight_peak,
    load_tests.request_pods_per_minute,
    kv_store.kv_lookup,
    kv_store.kv_lookup_as_of,
    kv_store.kv_key_history,
    kv_store.kv_heavy_keys_approx,
    text.word_count,
]


@pytest.mark.parametrize("plan_fn", PLANS, ids=lambda f: f.__name__)
def test_no_pairwise_or_row_python(spark, data_root, plan_fn):
    plan = plan_of(plan_fn(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{bad} in plan"


@pytest.mark.parametrize(
    "plan_fn, partial",
    [
        (catalog.analytic_catalog, "partial_min"),
        (catalog.genre_stats, "partial_count"),
        (kv_store.snapshot, "partial_max"),
        (text.word_count, "partial_count"),
        (load_tests.load_test_report, "partial_count"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_aggregates_combine_before_the_shuffle(spark, data_root, plan_fn, partial):
    plan = plan_of(plan_fn(spark, f"{data_root}/sf0.001"))
    assert partial in plan


def test_tag_stats_has_no_distinct_expand(spark, data_root):
    assert "Expand" not in plan_of(catalog.genre_stats(spark, f"{data_root}/sf0.001"))


def test_running_totals_sort_buckets_not_runs(spark, data_root):
    plan = plan_of(load_tests.request_progress(spark, f"{data_root}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line and "currentrow" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(text.word_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in plan
    plan = plan_of(load_tests.request_slowest(spark, f"{data_root}/sf0.001"))
    assert "client" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_analyses_do_not_carry_wide_text_through_the_dedupe(spark, data_root):
    plan = plan_of(catalog.genre_stats(spark, f"{data_root}/sf0.001"))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "summary" not in read_schema and "directors" not in read_schema
    assert "summary" not in plan
