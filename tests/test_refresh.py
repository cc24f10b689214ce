"""Genre statistics carried from one load day to the next."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.plans import catalog, jobs, refresh

COLUMNS = "src_row bigint, movie_id bigint, title string, original_title string, year string, rating_score string, rating_count string, collect_count string, genres string, countries string, directors string, summary string, loaded_at timestamp"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def exports(spark, rows):
    """Made-up raw catalog rows from (src_row, movie_id, score, votes, genres, loaded_at)."""
    full = [(n, m, "t", "t", "2000", score, votes, "1", genres, "c", "d", "s", None) for n, m, score, votes, genres, _ in rows]
    times = spark.createDataFrame([(r[0], r[5]) for r in rows], "src_row bigint, at string")
    raw = spark.createDataFrame(full, COLUMNS).drop("loaded_at")
    return raw.join(times, "src_row").withColumn("loaded_at", F.to_timestamp("at")).drop("at")


def test_replaced_rows_leave_their_genres(spark, tmp_path):
    raw = exports(
        spark,
        [
            (1, 1, "8.0", "10", "A/B", "2026-03-01 10:00:00"),
            (2, 2, "6.0", "5", "A/A", "2026-03-01 11:00:00"),
            (3, 1, "4.0", "20", "A", "2026-03-03 09:00:00"),
            (4, 1, "9.0", "99", "C", "2026-03-03 08:00:00"),  # older than row 3, of the same day
            (5, 3, "x", "1", "C", "2026-03-04 08:00:00"),  # invalid, but its day is a load day
            (6, 2, "6.0", "5", "B", "2026-03-06 00:00:00"),
            (7, 4, "1.0", "1", "Z", None),
        ],
    )
    sums = refresh.refresh(spark, raw, str(tmp_path / "t"))
    got = sorted((r.load_day.day, r.genre, r.movie_count, r.pairs, r.total_rating_count) for r in sums.collect())
    assert got == [
        (1, "A", 2, 3, 20),
        (1, "B", 1, 1, 10),
        (3, "A", 2, 3, 30),
        (4, "A", 2, 3, 30),
        (6, "A", 1, 1, 20),
        (6, "B", 1, 1, 5),
    ]


def test_day_by_day_equals_all_at_once_and_reruns_change_nothing(spark, sf, tmp_path):
    raw = catalog.raw_catalog(spark, sf)
    whole = rows_of(refresh.refresh(spark, raw, str(tmp_path / "whole")))
    table = str(tmp_path / "days")
    for first, last in ((1, 1), (2, 11), (2, 11), (12, 31), (1, 1)):
        some = raw.filter(F.dayofmonth("loaded_at").between(first, last))
        refresh.refresh(spark, some, table)
    # A run that stopped after writing its catalog leaves a version without statistics.
    (tmp_path / "days" / "v=9" / "catalog").mkdir(parents=True)
    assert rows_of(refresh.refresh(spark, raw, table)) == whole
    kept = spark.read.parquet(f"{table}/v=3/catalog").select(*jobs.UPSERT_COLUMNS)
    final = jobs.catalog_upsert(spark, sf, str(tmp_path / "upsert"))
    assert rows_of(kept) == rows_of(final)


def test_last_day_equals_statistics_of_the_merged_catalog(spark, sf, tmp_path):
    days = refresh.catalog_daily_refresh(spark, sf, str(tmp_path / "t"))
    last = days.agg(F.max("load_day")).first()[0]
    final = jobs.catalog_upsert(spark, sf, str(tmp_path / "upsert"))
    assert rows_of(days.filter(F.col("load_day") == F.lit(last)).drop("load_day")) == rows_of(catalog.genre_stats_of(final))


def test_without_rows_there_are_no_statistics(spark, tmp_path):
    raw = exports(spark, [(1, 1, "8.0", "10", "A", None)])
    assert refresh.refresh(spark, raw, str(tmp_path / "t")).collect() == []
