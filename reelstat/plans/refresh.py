"""A catalog kept current through its daily loads, with the genre statistics after each load day.

A run reads the rows loaded since the last one, the stored catalog and the stored statistics,
never earlier raw rows. Statistics are kept as exact sums: a load that replaces a movie's row
takes the old row's share out of its genres and adds the new one's, so a run costs one pass
over the changed movies however many days it covers.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.numeric import exact_mean, to_units
from reelstat.functions.timefn import utc_date
from reelstat.operators.tags import explode_tags
from reelstat.plans import catalog, jobs
from reelstat.session import fresh_folder, list_subfolders, path_exists, write_once

SUMS = ("movie_count", "pairs", "score_units", "total_rating_count")
COUNTED = ("movie_id", "genres", "rating_score", "rating_count")


def genre_changes(held: DataFrame | None, loads: DataFrame) -> DataFrame:
    """What each load day adds to and takes from the sums of each genre.

    ``loads`` has one row per movie and ``load_day``; ``held`` has the rows that the catalog
    held before the first of these days.
    """
    rows = loads.select("load_day", *COUNTED)
    if held is not None:
        rows = rows.unionByName(held.select(F.lit(None).cast("date").alias("load_day"), *COUNTED))
    replaced = F.lead("load_day").over(Window.partitionBy("movie_id").orderBy("load_day"))
    both = F.array(
        F.struct(F.col("load_day").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("day"), F.lit(-1).alias("sign")),
    )
    changes = rows.withColumn("replaced_on", replaced).select(*COUNTED, F.inline(F.filter(both, lambda c: c.day.isNotNull())))
    pairs = explode_tags(changes, "genres", ["day", "sign", "rating_score", "rating_count"], "genre", distinct=True)
    parts = F.col("sign") * F.col("m").cast("bigint")
    return pairs.groupBy("genre", F.col("day").alias("load_day")).agg(
        F.sum("sign").alias("movie_count"),
        F.sum(parts).alias("pairs"),
        F.sum(parts * to_units("rating_score")).alias("score_units"),
        F.sum(parts * F.col("rating_count")).alias("total_rating_count"),
    )


def running_sums(before: DataFrame | None, changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """The sums of every genre at the end of each of ``days``, changed that day or not.

    ``before`` has the sums ahead of the first day. Genres without a movie are left out.
    """
    if before is not None:
        changes = changes.unionByName(before.select("genre", F.lit(None).cast("date").alias("load_day"), *SUMS))
    in_order = Window.partitionBy("genre").orderBy("load_day")
    totals = changes.select(
        "genre",
        "load_day",
        F.lead("load_day").over(in_order).alias("until"),
        *[F.sum(c).over(in_order).cast(changes.schema[c].dataType).alias(c) for c in SUMS],
    )
    calendar = F.array(*[F.lit(d) for d in days])
    from_day = F.coalesce("load_day", F.lit(days[0]))
    lasting = F.filter(calendar, lambda d: (d >= from_day) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.filter("movie_count > 0").select(F.explode(lasting).alias("load_day"), "genre", *SUMS)


def refresh(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge the load days in ``raw`` into the catalog under ``table_dir`` and return the
    statistics of every load day so far.

    Days are merged in date order, each as a whole; a day up to the newest stored one was
    merged before and changes nothing. Rows without a load time belong to no day. Each run writes a version ``v=<n>`` with ``catalog`` and
    ``statistics``. It counts once both are written, so a run that stopped part way is done anew.
    """
    finished = [
        int(v.removeprefix("v="))
        for v in list_subfolders(spark, table_dir)
        if v.startswith("v=") and path_exists(spark, os.path.join(table_dir, v, "statistics", "_SUCCESS"))
    ]
    version = max(finished, default=0)
    held = stored = newest = None
    if version:
        held = spark.read.parquet(os.path.join(table_dir, f"v={version}", "catalog"))
        stored = spark.read.parquet(os.path.join(table_dir, f"v={version}", "statistics"))
        newest = stored.agg(F.max("load_day")).first()[0]
    day = utc_date("loaded_at")
    raw = raw.filter(day > F.lit(newest) if newest else day.isNotNull())
    days = sorted(r.load_day for r in raw.select(day.alias("load_day")).distinct().collect())  # one row per calendar day
    loads = jobs.upsert(None, jobs.valid_loads(raw).withColumn("load_day", day), keys=("movie_id", "load_day"))
    if not days:
        return genre_changes(None, loads) if stored is None else stored
    loads = write_once(loads, "day-loads")
    sums = running_sums(stored.filter(F.col("load_day") == F.lit(newest)) if newest else None, genre_changes(held, loads), days)
    target = os.path.join(table_dir, f"v={version + 1}")
    jobs.upsert(held, loads.drop("load_day")).write.mode("overwrite").parquet(os.path.join(target, "catalog"))
    every_day = sums if stored is None else stored.unionByName(sums)
    every_day.write.mode("overwrite").parquet(os.path.join(target, "statistics"))
    return spark.read.parquet(os.path.join(target, "statistics"))


def catalog_daily_refresh(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Per load day and genre, the genre statistics of the catalog as it stood that evening."""
    table_dir = table_dir or fresh_folder(spark, "catalog_daily_refresh")
    sums = refresh(spark, catalog.raw_catalog(spark, folder), table_dir)
    return sums.select("load_day", "genre", "movie_count", exact_mean("score_units", "pairs", 2).alias("avg_rating"), "total_rating_count")
