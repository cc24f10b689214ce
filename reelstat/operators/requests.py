"""Load-test analytics over a request log: one row per request outcome.

The log may repeat a request (exact copies share ``request_id``); every statistic counts a
request once. All statistics are keyed by ``run_id`` and computed as partial-then-final
aggregates, bucketed running totals or group-limited windows, so a run holding a large
share of the log does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.timefn import MICROS_PER_SECOND, floor_micros, micros, seconds_between, utc_minute
from reelstat.operators.ranking import top_k_per_group
from reelstat.operators.running import running_totals

RUN = "run_id"


def unique_requests(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``request_id`` with only ``columns`` (pruned before the shuffle)."""
    cols = list(dict.fromkeys(["request_id", *columns]))
    return log.select(*cols).dropDuplicates(["request_id"])


def is_ok(status: str | Column = "status") -> Column:
    """Success is an HTTP status from 200 to 299; a null status (timeout) is a failure."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def status_class(status: str | Column = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    hundreds = F.floor(s / 100).cast("int")
    return (
        F.when(s.isNull(), F.lit("none"))
        .when(s.between(100, 599), F.concat(hundreds.cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def load_test_report(log: DataFrame) -> DataFrame:
    """Per run: requests, successes, failures, elapsed seconds, requests per second and mean
    latency (failures included). Elapsed is the last finish minus the first start."""
    reqs = unique_requests(log, [RUN, "status", "started_at", "finished_at", "duration"])
    agg = reqs.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_ok()).alias("ok"),
        F.min("started_at").alias("_first"),
        F.max("finished_at").alias("_last"),
        F.avg("duration").alias("avg_latency"),
    )
    elapsed = seconds_between("_last", "_first")
    return agg.select(
        RUN,
        "requests",
        "ok",
        (F.col("requests") - F.col("ok")).alias("failed"),
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("requests") / elapsed).otherwise(F.lit(0.0)).alias("rps"),
        "avg_latency",
    )


def progress(log: DataFrame, every: int = 500, bucket_seconds: int = 1) -> DataFrame:
    """Running totals per run in completion order (finished_at, request_id), reported at
    every ``every``-th request and at the last one."""
    reqs = unique_requests(log, [RUN, "status", "started_at", "finished_at"])
    bucket = floor_micros("finished_at", bucket_seconds * MICROS_PER_SECOND)
    ranked = running_totals(
        reqs,
        [RUN],
        bucket,
        ["finished_at", "request_id"],
        {"completed": F.lit(1).cast("bigint"), "_ok_so_far": is_ok().cast("bigint")},
    )
    runs = reqs.groupBy(RUN).agg(F.count(F.lit(1)).alias("total"), F.min("started_at").alias("_first"))
    marks = ranked.join(runs, RUN).filter((F.col("completed") % every == 0) | (F.col("completed") == F.col("total")))
    return marks.select(
        RUN,
        "completed",
        "total",
        F.col("_ok_so_far").alias("ok"),
        seconds_between("finished_at", "_first").alias("elapsed_seconds"),
    )


def status_breakdown(log: DataFrame) -> DataFrame:
    """Per run and status class: request count and share of the run's requests."""
    reqs = unique_requests(log, [RUN, "status"])
    counts = reqs.groupBy(RUN, status_class().alias("status_class")).agg(F.count(F.lit(1)).alias("requests"))
    run_total = F.sum("requests").over(Window.partitionBy(RUN))
    return counts.withColumn("share", F.col("requests") / run_total)


def slowest(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests per run (ties to the smaller request_id)."""
    reqs = unique_requests(log, [RUN, "duration", "status", "pod"])
    ranked = top_k_per_group(reqs, [RUN], [F.col("duration").desc(), F.col("request_id").asc()], k, "rank")
    return ranked.select(RUN, "rank", "request_id", "duration", "status", "pod")


def pod_summary(log: DataFrame) -> DataFrame:
    """Per run and answering pod (null pod: no answer): load, successes and latency."""
    reqs = unique_requests(log, [RUN, "pod", "status", "duration"])
    return reqs.groupBy(RUN, "pod").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_ok()).alias("ok"),
        F.avg("duration").alias("avg_latency"),
        F.max("duration").alias("max_latency"),
    )


def minute_rate(log: DataFrame) -> DataFrame:
    """Per run and UTC minute of completion: completed, successes and mean latency."""
    reqs = unique_requests(log, [RUN, "finished_at", "status", "duration"])
    return reqs.groupBy(RUN, utc_minute("finished_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(is_ok()).alias("ok"),
        F.avg("duration").alias("avg_latency"),
    )


def pods_per_minute(log: DataFrame) -> DataFrame:
    """Per run and UTC minute: completed requests and distinct answering pods.

    Two aggregation levels (minute and pod, then minute) instead of a distinct aggregate,
    so both levels combine map-side.
    """
    reqs = unique_requests(log, [RUN, "finished_at", "pod"])
    per_pod = reqs.groupBy(RUN, utc_minute("finished_at").alias("minute"), "pod").agg(F.count(F.lit(1)).alias("_n"))
    return per_pod.groupBy(RUN, "minute").agg(F.sum("_n").alias("completed"), F.count("pod").alias("pods"))


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per run; rank error at most 1/accuracy."""
    reqs = unique_requests(log, [RUN, "duration"])
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return reqs.groupBy(RUN).agg(q.alias("_q")).select(
        RUN, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def distinct_clients_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per run; copies do not change it."""
    return log.groupBy(RUN).agg(F.approx_count_distinct("client", rsd).alias("approx_clients"))


def inflight(reqs: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """``run_id, t, delta, inflight``: requests in flight from each instant at which one starts or ends."""
    events = reqs.select(
        RUN,
        F.inline(
            F.array(
                F.struct(F.col("started_at").alias("t"), F.lit(1).alias("d")),
                F.struct(F.col("finished_at").alias("t"), F.lit(-1).alias("d")),
            )
        ),
    )
    deltas = events.groupBy(RUN, "t").agg(F.sum("d").cast("bigint").alias("delta"))
    bucket = floor_micros("t", bucket_seconds * MICROS_PER_SECOND)
    return running_totals(deltas, [RUN], bucket, ["t"], {"inflight": F.col("delta")})


def inflight_peak(log: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Peak concurrency per run and the first instant it is reached.

    A request is in flight on [started_at, finished_at). Each request contributes +1 at its
    start and -1 at its end; summing the deltas per instant and running them in time order
    gives the concurrency at every instant (ends and starts at one instant net out, so a
    zero-length request never counts).
    """
    level = inflight(unique_requests(log, [RUN, "started_at", "finished_at"]), bucket_seconds)
    best = level.groupBy(RUN).agg(F.max(F.struct(F.col("inflight"), (-micros("t")).alias("_neg"))).alias("_b"))
    return best.select(
        RUN,
        F.col("_b.inflight").alias("peak_inflight"),
        F.timestamp_micros(-F.col("_b._neg")).alias("peak_at"),
    )


def load_latency(log: DataFrame) -> DataFrame:
    """Per run and load: requests that started at it, failures among them, and mean latency.

    The load is the number of other requests in flight at a request's start. Of requests that
    start together each counts for the others, and one of zero length for none.
    """
    reqs = unique_requests(log, [RUN, "started_at", "finished_at", "status", "duration"])
    # Requests of one instant share their load, so they are combined before the join.
    lasting = (F.col("finished_at") > F.col("started_at")).cast("int").alias("_self")
    starts = reqs.groupBy(RUN, F.col("started_at").alias("t"), lasting).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~is_ok()).alias("_failed"), F.sum("duration").alias("_total")
    )
    loads = starts.join(inflight(reqs), [RUN, "t"]).groupBy(RUN, (F.col("inflight") - F.col("_self")).alias("load"))
    return loads.agg(F.sum("_n").alias("requests"), F.sum("_failed").alias("failed"), (F.sum("_total") / F.sum("_n")).alias("avg_latency"))


def error_breakdown(log: DataFrame) -> DataFrame:
    """Per run and error text (null: no error): requests and their share of the run."""
    reqs = unique_requests(log, [RUN, "error"])
    counts = reqs.groupBy(RUN, "error").agg(F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy(RUN)))


def autoscaling(unique: DataFrame) -> DataFrame:
    """Per run: pods that joined, seconds until the last one did, and requests, failures and
    mean latency before and after that moment.

    ``unique`` holds each request once. A pod joins at its first answer's finish; a request
    without a pod got no answer. Without any pod, every request counts as before.
    """
    joined = unique.filter(F.col("pod").isNotNull()).groupBy(RUN, "pod").agg(F.min("finished_at").alias("_joined"))
    pods = joined.groupBy(RUN).agg(F.count(F.lit(1)).alias("pods"), F.max("_joined").alias("_last_join"))
    before = F.col("_last_join").isNull() | (F.col("finished_at") < F.col("_last_join"))
    sides = {"before": before, "after": ~before}
    measures = [F.count_if(side).alias(f"requests_{name}") for name, side in sides.items()]
    measures += [F.count_if(side & ~is_ok()).alias(f"failed_{name}") for name, side in sides.items()]
    measures += [F.avg(F.when(side, F.col("duration"))).alias(f"avg_latency_{name}") for name, side in sides.items()]
    runs = unique.join(pods, RUN, "left").groupBy(RUN).agg(
        F.coalesce(F.max("pods"), F.lit(0)).alias("pods"), F.max("_last_join").alias("_last_join"), F.min("started_at").alias("_start"), *measures
    )
    return runs.withColumn("scale_out_seconds", seconds_between("_last_join", "_start")).select(
        RUN, "pods", "scale_out_seconds", "requests_before", "requests_after", "failed_before", "failed_after", "avg_latency_before", "avg_latency_after"
    )
