"""Bursts: stretches of a client's requests without a long pause.

A burst is described by its first and last finish, its requests and its failures, and so is a
single request or all requests of one minute. Bursts of any size are merged by one rule: they
belong together unless a pause of more than ``pause`` seconds lies between them. Merging
bursts that were already merged changes nothing, so a stream carries its open bursts along
and merges them with what arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.timefn import MICROS_PER_SECOND, floor_micros, micros
from reelstat.operators.requests import is_ok

CLIENT = ("run_id", "client")
BURST = (*CLIENT, "burst_start", "burst_end", "requests", "failed")


def on_time(requests: DataFrame, lateness: int = 3600) -> DataFrame:
    """Requests that were logged at most ``lateness`` seconds after they finished."""
    return requests.filter(micros("ingested_at") - micros("finished_at") <= lateness * MICROS_PER_SECOND)


def request_groups(requests: DataFrame, pause: int = 60) -> DataFrame:
    """Requests as small bursts: all that a client finished within the same ``pause`` seconds.

    Combined per map task, so the busiest client sends one row per interval to its task.
    """
    interval = floor_micros("finished_at", pause * MICROS_PER_SECOND).alias("_interval")
    grouped = requests.groupBy(*CLIENT, interval).agg(
        F.min("finished_at").alias("burst_start"),
        F.max("finished_at").alias("burst_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~is_ok()).alias("failed"),
    )
    return grouped.select(*BURST)


def merge_bursts(bursts: DataFrame, pause: int = 60) -> DataFrame:
    """Bursts with no pause of more than ``pause`` seconds between them become one."""
    order = Window.partitionBy(*CLIENT).orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((micros("burst_start") - micros(before) > pause * MICROS_PER_SECOND).cast("int"), F.lit(1))
    numbered = bursts.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(order))
    merged = numbered.groupBy(*CLIENT, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("requests").alias("requests"), F.sum("failed").alias("failed")
    )
    return merged.select(*BURST)
