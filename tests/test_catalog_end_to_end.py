"""A small hand-made catalog CSV through every cleaning recipe and catalog analysis.

The rows are made up for the test: a multi-line quoted summary, a repeated id, padded and
repeated genres, placeholders, a zero score, values on and outside the range bounds and
rows missing each required field.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.operators import profiling
from reelstat.plans import catalog
from reelstat.plans.presets import CATALOG_COLUMNS
from reelstat.sources import files

CSV_TEXT = """movie_id,title,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
1,Alpha,A,1994,9.0,2000,10,Drama/Crime,US,D1,"line one
line ""two"", end"
1,Alpha again,A,1994,1.0,5,10,Comedy,US,D1,duplicate id
2,Beta,,1999,8.0,1000,, Drama / Drama ,US/UK,,
3,Gamma,"  ",1990,0,,3,Drama//Unknown,,D3,unrated
4,Delta,D,2000,9.0,999,4,,FR,D4,no genres
5,Epsilon,E,1880,10,1500,5,剧情,CN,D5,lower year bound
6,Zeta,Z,2031,7.0,3000,6,Comedy,US,D6,year out of range
7,Eta,H,2005,11,3000,7,Comedy,US,D7,score out of range
8,,T,2005,6.0,3000,8,Comedy,US,D8,no title
9,Iota,I,,5.0,3000,9,Comedy,US,D9,no year
10,Kappa,K,2005,,3000,10,Comedy,US,D10,no score
,Lambda,L,2005,5.0,3000,11,Comedy,US,D11,no id
"""

SCHEMA = "movie_id bigint, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS[1:])


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "catalog.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    # One multi-line file is read by one task in file order, so the row id is the arrival order.
    df = files.read_csv(spark, str(path), schema=SCHEMA)
    return df.withColumn("src_row", F.monotonically_increasing_id()).select("src_row", *CATALOG_COLUMNS).cache()


def ids(df):
    return sorted(r.movie_id for r in df.select("movie_id").collect())


def test_scan(raw):
    rows = raw.orderBy("src_row").collect()
    assert len(rows) == 12
    assert rows[0].summary == 'line one\nline "two", end'
    assert rows[2].genres == " Drama / Drama "


def test_missing_profile(raw):
    got = {r.column_name: (r.missing_count, r.missing_pct) for r in profiling.missing_profile(raw, CATALOG_COLUMNS).collect()}
    assert got["original_title"] == (2, 16.67)
    assert all(v == (1, 8.33) for k, v in got.items() if k != "original_title")


def test_recipes(raw):
    descriptive = catalog.descriptive_catalog_of(raw)
    assert ids(descriptive) == [1, 2, 3, 4, 5, 6, 7]
    audit = profiling.row_audit(raw, descriptive).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (12, 7, 5)
    assert ids(catalog.analytic_catalog_of(raw)) == [1, 2, 3, 4, 5]
    assert ids(catalog.clean_minimal_of(raw)) == [1, 2, 3, 5, 6, 7, 8, 9]


def test_analyses(raw):
    cat = catalog.analytic_catalog_of(raw).cache()
    stats = [tuple(r) for r in catalog.genre_stats_of(cat).collect()]
    assert stats == [("Drama", 3, 6.25, 4000), ("剧情", 1, 10.0, 1500), ("Crime", 1, 9.0, 2000)]
    assert [r.title for r in catalog.top_rated_of(cat).collect()] == ["Epsilon", "Alpha", "Beta"]
    trend = [tuple(r) for r in catalog.decade_trend_of(cat).collect()]
    assert trend == [(1880, 1, 10.0, 1500), (1990, 3, 5.67, 1000), (2000, 1, 9.0, 999)]
    top3 = [(r.decade, r.rank_in_decade, r.title) for r in catalog.decade_top3_of(cat).collect()]
    assert top3 == [(1990, 1, "Alpha"), (1990, 2, "Beta"), (1880, 1, "Epsilon")]
    margins = [(r.title, r.rating_above_decade_avg) for r in catalog.above_decade_mean_of(cat).collect()]
    assert margins == [("Alpha", 3.33), ("Beta", 2.33), ("Epsilon", 0.0)]
    minimal = [tuple(r) for r in catalog.genre_stats_minimal_of(catalog.clean_minimal_of(raw)).collect()]
    assert minimal == [("Comedy", 4, 7.25), ("Drama", 3, 6.25), ("剧情", 1, 10.0), ("Crime", 1, 9.0)]
