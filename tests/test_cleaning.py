"""Cleaning rules on small hand-built catalog rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions.parsing import parse_real, parse_whole
from reelstat.operators import cleaning
from reelstat.plans import catalog
from reelstat.plans.presets import ANALYTIC, CATALOG_COLUMNS, DESCRIPTIVE

RAW_SCHEMA = (
    "src_row bigint, movie_id bigint, title string, original_title string, year string, rating_score string, "
    "rating_count string, collect_count string, genres string, countries string, directors string, summary string, "
    "src_file string, loaded_at timestamp"
)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw_rows(spark, rows):
    full = [(*r, "export.csv", T0) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.mark.parametrize(
    "text, whole, real",
    [
        ("1994", 1994, 1994.0),
        (" 1994 ", 1994, 1994.0),
        ("1994.0", 1994, 1994.0),
        ("1994.7", 1994, 1994.7),
        ("+5", 5, 5.0),
        ("-1", -1, -1.0),
        ("未知", None, None),
        ("", None, None),
        ("8.7分", None, None),
        ("1.2万", None, None),
        ("NaN", None, None),
        ("1e3", None, None),
        ("\t7", None, None),
        ("　1994", None, None),
        ("12345678901234567890", None, 12345678901234567890.0),
        (None, None, None),
    ],
)
def test_number_parsing(spark, text, whole, real):
    row = spark.createDataFrame([(text,)], "s string").select(
        parse_whole("s", "int").alias("i"), parse_whole("s", "bigint").alias("l"), parse_real("s").alias("d")
    ).first()
    assert row.i == (whole if whole is None or abs(whole) < 2**31 else None)
    assert row.l == whole
    assert row.d == real


def test_analytic_cleaning_rules(spark):
    # Made-up raw catalog rows, one per rule (and a valid copy after an invalid one).
    rows = [
        # id 1: the first copy is invalid (score out of range), the second is valid and wins
        (1, 1, "Alpha", "A", "1994", "11.5", "2000", "10", "剧情/犯罪", "US", "D1", "s"),
        (2, 1, "Alpha again", "A", "1994.0", "9.0", None, "x", None, None, None, None),
        (3, 2, "Beta", None, " 1999 ", "0", "1.2万", "7", " 剧情 / 剧情 ", "US/UK", "D2", None),
        (4, 3, "Gamma", "  ", "1880", "10", "999", "3", "Unknown", "FR", "D3", "t"),
        (5, 4, "Delta", "D", "2031", "7.0", "3000", "6", "喜剧", "US", "D4", "u"),
        (6, 5, None, "E", "2005", "6.0", "3000", "8", "喜剧", "US", "D5", "v"),
        (7, 6, "Zeta", "Z", "未知", "5.0", "3000", "9", "喜剧", "US", "D6", "w"),
        (8, 7, "Eta", "H", "2005", "8.7分", "3000", "9", "喜剧", "US", "D7", "x"),
        (9, None, "Theta", "T", "2005", "5.0", "3000", "11", "喜剧", "US", "D8", "y"),
        (10, 2, "Beta copy", None, "1999", "5.5", "10", "7", "剧情", "US", "D2", None),
    ]
    raw = raw_rows(spark, rows)
    cleaned = {r.movie_id: r for r in catalog.analytic_catalog_of(raw).collect()}
    assert sorted(cleaned) == [1, 2, 3]
    assert cleaned[1].title == "Alpha again" and cleaned[1].year == 1994 and cleaned[1].rating_count == 0
    assert cleaned[1].collect_count == 0 and cleaned[1].genres == "Unknown" and cleaned[1].summary is None
    assert cleaned[2].title == "Beta" and cleaned[2].rating_score == 0.0 and cleaned[2].rating_count == 0
    assert cleaned[2].genres == " 剧情 / 剧情 " and cleaned[2].original_title is None
    assert cleaned[3].year == 1880 and cleaned[3].rating_score == 10.0 and cleaned[3].original_title == "  "

    reasons = {r.src_row: r.reason for r in cleaning.quarantine(raw, ANALYTIC).collect()}
    assert reasons == {
        1: "score_out_of_range",
        5: "year_out_of_range",
        6: "missing_field",
        7: "bad_year",
        8: "bad_score",
        9: "missing_field",
        10: "duplicate",
    }
    # Every raw row is either kept or quarantined, exactly once.
    assert len(reasons) + len(cleaned) == len(rows)


def test_analytic_cleaning_is_idempotent(spark, sf):
    once = catalog.analytic_catalog(spark, sf)
    again_input = once.withColumn("src_row", F.col("movie_id")).select("src_row", *[F.col(c).cast("string") if c in ("year", "rating_score", "rating_count", "collect_count") else F.col(c) for c in CATALOG_COLUMNS])
    twice = cleaning.clean(again_input, ANALYTIC)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    ids = once.select("movie_id")
    assert ids.count() == ids.distinct().count()


def test_descriptive_cleaning_keeps_unparsable_as_null(spark):
    # Made-up raw rows with unparsable numbers and blank text.
    rows = [
        (1, 10, "A", None, "abc", "NaN", "", None, None, None, None, None),
        (2, 10, "A2", "x", "2000", "5", "1", "2", "g", "c", "d", "s"),
        (3, 11, "B", "  ", "2031", "85", "1.5", "-3", "", "", "", ""),
    ]
    out = {r.movie_id: r for r in catalog.descriptive_catalog_of(raw_rows(spark, rows)).collect()}
    assert out[10].year is None and out[10].rating_score is None and out[10].rating_count is None
    assert out[10].original_title == "未知" and out[10].genres == "未知" and out[10].summary == "暂无简介"
    assert out[11].year == 2031 and out[11].rating_score == 85.0 and out[11].rating_count == 1
    assert out[11].collect_count == -3 and out[11].original_title == "  " and out[11].genres == ""


def test_minimal_cleaning(spark):
    rows = [
        (1, 1, "A", None, None, "bad", None, None, "剧情", None, None, None),
        (2, 1, "A", None, None, "11.5", None, None, "剧情", None, None, None),
        (3, 2, "B", None, None, "7", None, None, None, None, None, None),
        (4, 3, "C", None, None, "", None, None, "", None, None, None),
    ]
    out = sorted(map(tuple, catalog.clean_minimal_of(raw_rows(spark, rows)).collect()))
    assert out == [(1, 11.5, "剧情")]


def test_keep_first_is_partitioning_independent(spark):
    df = spark.range(0, 2000).select((F.col("id") % 7).alias("k"), (2000 - F.col("id")).alias("o"), F.col("id").cast("string").alias("v"))
    a = cleaning.keep_first(df.repartition(13), "k", "o").collect()
    b = cleaning.keep_first(df.coalesce(1), "k", "o").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r.o == min(2000 - i for i in range(2000) if i % 7 == r.k) for r in a)


def test_descriptive_spec_columns():
    assert tuple(DESCRIPTIVE.output) == CATALOG_COLUMNS


def test_duplicate_ids_brute_force(spark, sf):
    raw = spark.read.parquet(f"{sf}/movies_raw.parquet").toPandas()
    raw = raw[raw["movie_id"].notna()]
    others = [c for c in CATALOG_COLUMNS if c != "movie_id"]
    want = {}
    for mid, g in raw.groupby("movie_id"):
        if len(g) < 2:
            continue
        distinct = {tuple(None if v is None or (isinstance(v, float) and v != v) else v for v in row) for row in g[others].itertuples(index=False)}
        want[int(mid)] = (len(g), int(g["src_row"].min()), int(g["src_row"].max()), len(distinct) > 1)
    got = {r.movie_id: (r.copies, r.first_src_row, r.last_src_row, r.conflicting) for r in catalog.catalog_duplicate_ids(spark, sf).collect()}
    assert got == want


def test_title_year_collisions_brute_force(spark, sf):
    cat = catalog.analytic_catalog(spark, sf).select("movie_id", "title", "year").collect()
    groups = {}
    for r in cat:
        groups.setdefault((r.title.strip(" "), r.year), []).append(r.movie_id)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r.title_key, r.year): (r.movie_count, r.movie_ids) for r in catalog.title_year_collisions(spark, sf).collect()}
    assert got == want


@pytest.mark.parametrize("plan_fn", [catalog.genre_stats, catalog.decade_trend, catalog.above_decade_mean, catalog.missing_profile])
def test_results_do_not_depend_on_ansi_mode(spark, sf, plan_fn):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted(map(tuple, plan_fn(spark, sf).collect()))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(map(tuple, plan_fn(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_results_do_not_depend_on_partitioning(spark, sf):
    raw = catalog.raw_catalog(spark, sf)
    a = sorted(map(tuple, catalog.genre_stats_of(catalog.analytic_catalog_of(raw)).collect()))
    b = sorted(map(tuple, catalog.genre_stats_of(catalog.analytic_catalog_of(raw.repartition(11))).collect()))
    assert a == b
