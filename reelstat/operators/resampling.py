"""How sure a ratio of means is, by resampling in one pass.

Each row enters every resample a random number of times, drawn from a Poisson distribution of
mean 1, as if rows were redrawn with replacement. The numbers follow from a hash of the row's
key and the resample, and values are summed as whole microseconds: the same table gives the
same interval however its rows are ordered or divided. Sums combine per map task, so a
configuration with very many rows is one small table of sums per task.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
SCALE = 1_000_000


def poisson(uniform: Column, most: int = 12) -> Column:
    """A Poisson number of mean 1 for a uniform number from 0 to 1."""
    below = list(accumulate(exp(-1) / factorial(k) for k in range(most)))
    return sum(((uniform >= edge).cast("int") for edge in below[1:]), (uniform >= below[0]).cast("int"))


def resampled_means(rows: DataFrame, groups: list[str], key: str, value: str, resamples: int = RESAMPLES) -> DataFrame:
    """``groups, resample, mean``: the mean of ``value`` in every resample of a group; null if it drew no rows."""
    each = rows.select(*groups, F.round(F.col(value) * SCALE).cast("bigint").alias("_v"), key, F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    # The hash is taken twice, since neighbouring keys give related hashes the first time.
    uniform = F.shiftrightunsigned(F.xxhash64(F.xxhash64(key, "resample"), F.col("resample")), 11) / F.lit(float(1 << 53))
    times = each.withColumn("_times", poisson(uniform))
    sums = times.filter("_times > 0").groupBy(*groups, "resample").agg(F.sum(F.col("_v") * F.col("_times")).alias("_sum"), F.sum("_times").alias("_n"))
    return sums.select(*groups, "resample", (F.col("_sum") / F.col("_n") / SCALE).alias("mean"))


def speedup_interval(summary: DataFrame, least_jobs: int = 20, baseline: str = "pandas", engine: str = "pyspark") -> DataFrame:
    """Per workload and executors: jobs, speedup over the baseline, and its 95 % interval.

    ``summary`` has one row per job. The interval is null without a speedup and where either
    side has fewer than ``least_jobs`` jobs.
    """
    timed = summary.filter(F.col("average_seconds").isNotNull())
    fast, slow = timed.filter(F.col("engine") == engine), timed.filter(F.col("engine") == baseline)
    # Decimals add up to the same sum in any order.
    mean = F.sum(F.col("average_seconds").cast("decimal(30,12)")).cast("double") / F.count(F.lit(1))
    means = fast.groupBy("workload", "executors").agg(F.count(F.lit(1)).alias("jobs"), mean.alias("_own"))
    base = slow.groupBy("workload").agg(F.count(F.lit(1)).alias("_base_jobs"), mean.alias("_base"))
    found = means.join(base, "workload", "left").withColumn("speedup", F.try_divide("_base", "_own"))

    ours = resampled_means(fast, ["workload", "executors"], "job_id", "average_seconds")
    theirs = resampled_means(slow, ["workload"], "job_id", "average_seconds").withColumnRenamed("mean", "_base_mean")
    drawn = ours.join(theirs, ["workload", "resample"]).withColumn("_s", F.try_divide("_base_mean", "mean"))
    points = drawn.groupBy("workload", "executors").agg(F.percentile("_s", F.array(F.lit(0.025), F.lit(0.975))).alias("_points"))
    enough = F.col("speedup").isNotNull() & (F.least("jobs", "_base_jobs") >= least_jobs)
    low, high = (F.when(enough, F.get("_points", F.lit(i))).alias(name) for i, name in enumerate(("speedup_low", "speedup_high")))
    return found.join(points, ["workload", "executors"], "left").select("workload", "executors", "jobs", "speedup", low, high)
