"""Incremental versions of the catalog, log, load-test and key-value jobs.

Each job reads Parquet files as they arrive, keeps its state across micro-batches and is
restartable from its checkpoint folder: Spark's checkpoint records which files were read,
and every sink write is either Spark's exactly-once file sink or keyed by the micro-batch id,
so a replayed batch replaces its own output. The final result over the whole input equals
the batch job's result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.timefn import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros, seconds_between, utc_minute
from reelstat.operators import bursts, cleaning, keyed
from reelstat.operators.requests import is_ok
from reelstat.operators.runs import finish_records
from reelstat.plans.presets import ANALYTIC
from reelstat.session import write_once
from reelstat.sources import run_records as rr
from reelstat.streaming.common import batch_folder, batch_ids, newest_rows, parquet_stream, read_batches, run_available, write_batch

BatchFn = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, fn: BatchFn, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


# ---------------------------------------------------------------- catalog rows


def stream_clean_catalog(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean raw catalog rows as they arrive, emitting each movie once.

    The checkpointed state holds the ids of all movies so far and nothing else of them: a
    streaming dedupe on the id column yields the ids that are new, and these travel beside the
    valid rows of the same micro-batch, whose first row of each new id is written. Earlier
    output is never read. A replayed batch starts from the state before it and overwrites its
    own folder, so a restart neither repeats nor loses a movie. Files are expected in arrival
    (``src_row``) order.
    """
    rows_dir = os.path.join(out_dir, "rows")
    flagged = cleaning.classify(parquet_stream(spark, source, max_files_per_trigger), ANALYTIC)
    valid = flagged.filter(F.col(cleaning.REASON).isNull()).select("movie_id", F.struct("src_row", *ANALYTIC.output).alias("row"))
    new_ids = valid.select("movie_id").dropDuplicates(["movie_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        # One row of each new id has no ``row``. An aggregate, not a join: the state may be read only once.
        firsts = batch.groupBy("movie_id").agg(F.min("row").alias("row"), F.max(F.col("row").isNull()).alias("new"))
        write_batch(firsts.filter("new").select("row.*").drop("src_row"), rows_dir, batch_id)

    _start(valid.unionByName(new_ids, allowMissingColumns=True), process, os.path.join(out_dir, "_checkpoint"))
    return read_batches(spark, rows_dir)


# ---------------------------------------------------------------- driver logs


def stream_run_log_extract(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each job's latest result record (largest line_no) while log lines arrive.

    A streaming aggregate per job holds ``max(struct(line_no, record))`` and whether any
    result line was seen; both ignore repeated lines and arrival order. Each micro-batch writes
    the jobs it touched, and the newest row of a job is the answer.
    """
    result_dir = os.path.join(out_dir, "records")
    lines = parquet_stream(spark, source, max_files_per_trigger)
    rec = rr.line_record("line")
    per_job = lines.select("job_id", "line_no", rec.alias("_rec")).groupBy("job_id").agg(
        F.max(F.col("_rec").isNotNull()).alias("found"),
        F.max(F.struct(F.when(F.col("_rec").isNotNull(), F.col("line_no")).alias("n"), F.col("_rec").alias("rec"))).alias("_best"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("job_id", "found", F.col("_best.rec").alias("_rec")), result_dir, batch_id)

    _start(per_job, process, os.path.join(out_dir, "_checkpoint"), mode="update")
    return finish_records(newest_rows(spark, result_dir, ["job_id"]), ["job_id", "found"])


# ---------------------------------------------------------------- request outcomes


def unique_request_stream(reqs: DataFrame, dedupe_horizon: str | None) -> DataFrame:
    """Drop repeated rows of a request from a stream ordered by ``ingested_at``.

    Without a horizon every request id stays in the state store, so copies arriving any time
    later still count once (exact, state grows with the ids). With a horizon such as
    ``"6 hours"`` ids are forgotten once the ``ingested_at`` watermark passes them, which
    bounds the state; copies must then arrive within the horizon of the first one.
    """
    if dedupe_horizon is None:
        return reqs.dropDuplicates(["request_id"])
    return reqs.withWatermark("ingested_at", dedupe_horizon).dropDuplicatesWithinWatermark(["request_id"])


def stream_request_summary(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, dedupe_horizon: str | None = None
) -> DataFrame:
    """Per-run load-test totals kept up to date as request outcomes arrive.

    Repeated rows of a request are dropped by a streaming dedupe on request_id (see
    :func:`unique_request_stream`); the per-run totals are a streaming aggregate. Both live
    in the checkpointed state store.
    """
    result_dir = os.path.join(out_dir, "summary")
    reqs = parquet_stream(spark, source, max_files_per_trigger).select(
        "request_id", "run_id", "status", "started_at", "finished_at", "duration", "ingested_at"
    )
    totals = unique_request_stream(reqs, dedupe_horizon).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_ok()).alias("ok"),
        F.min("started_at").alias("_first"),
        F.max("finished_at").alias("_last"),
        F.sum("duration").alias("_duration"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, result_dir, batch_id)

    _start(totals, process, os.path.join(out_dir, "_checkpoint"), mode="update")
    t = newest_rows(spark, result_dir, ["run_id"])
    elapsed = seconds_between("_last", "_first")
    return t.select(
        "run_id",
        "requests",
        "ok",
        (F.col("requests") - F.col("ok")).alias("failed"),
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("requests") / elapsed).otherwise(F.lit(0.0)).alias("rps"),
        (F.col("_duration") / F.col("requests")).alias("avg_latency"),
    )


def stream_minute_windows(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness_minutes: int = 10,
    max_files_per_trigger: int | None = None,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Per run and UTC minute of completion: counted requests, successes, and rows dropped
    for arriving more than ``lateness_minutes`` after the end of their window.

    Lateness is judged per row from its own ``ingested_at`` and window end, so the result
    does not depend on how rows are grouped into micro-batches.
    """
    result_dir = os.path.join(out_dir, "windows")
    reqs = parquet_stream(spark, source, max_files_per_trigger).select(
        "request_id", "run_id", "status", "finished_at", "ingested_at"
    )
    start = utc_minute("finished_at")
    deadline_micros = micros(start) + F.lit(MICROS_PER_MINUTE + lateness_minutes * MICROS_PER_MINUTE)
    late = micros("ingested_at") > deadline_micros
    unique = unique_request_stream(reqs, dedupe_horizon)
    flagged = unique.select("run_id", start.alias("window_start"), late.alias("_late"), is_ok().alias("_ok"))
    windows = flagged.groupBy("run_id", "window_start").agg(
        F.count_if(~F.col("_late")).alias("completed"),
        F.count_if(~F.col("_late") & F.col("_ok")).alias("ok"),
        F.count_if(F.col("_late")).alias("dropped"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, result_dir, batch_id)

    _start(windows, process, os.path.join(out_dir, "_checkpoint"), mode="update")
    return newest_rows(spark, result_dir, ["run_id", "window_start"])


def stream_client_bursts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    pause: int = 60,
    lateness: int = 3600,
    max_files_per_trigger: int | None = None,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Bursts of each client's requests, each written once, when nothing can change it any more.

    Files arrive in ``ingested_at`` order. Once a row of time ``t`` has arrived, requests that
    finished more than ``lateness`` seconds before ``t`` can only come too late, so bursts that
    ended another ``pause`` earlier are final. The others stay open: each micro-batch writes
    them beside its final ones, and the next one reads no more than that. The result is
    all final bursts and those still open when the input has drained.
    """
    final_dir, open_dir = os.path.join(out_dir, "bursts"), os.path.join(out_dir, "open")
    columns = ["request_id", "run_id", "client", "status", "finished_at", "ingested_at"]
    requests = unique_request_stream(parquet_stream(spark, source, max_files_per_trigger).select(*columns), dedupe_horizon)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Observed while the bursts are written: reading the batch again would repeat its dedupe.
        arrival = Observation()
        seen = batch.observe(arrival, F.max(micros("ingested_at")).alias("newest"))
        arrived = bursts.request_groups(bursts.on_time(seen, lateness), pause)
        earlier = [b for b in batch_ids(session, open_dir) if b < batch_id]
        if earlier:
            arrived = arrived.unionByName(session.read.parquet(batch_folder(open_dir, max(earlier))))
        merged = write_once(bursts.merge_bursts(arrived, pause), "merged-bursts")
        newest = arrival.get["newest"]
        final = F.lit(False) if newest is None else micros("burst_end") < newest - (lateness + pause) * MICROS_PER_SECOND
        write_batch(merged.filter(final), final_dir, batch_id)
        write_batch(merged.filter(~final), open_dir, batch_id)

    _start(requests, process, os.path.join(out_dir, "_checkpoint"))
    still_open = spark.read.parquet(batch_folder(open_dir, max(batch_ids(spark, open_dir))))
    return read_batches(spark, final_dir).unionByName(still_open)


# ---------------------------------------------------------------- key-value writes


def stream_kv_snapshot(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the store snapshot from the write log as it arrives.

    A streaming aggregate keeps, per key, the write with the largest seq in the checkpointed
    state store, so late and repeated writes cannot undo newer ones. In update mode each
    micro-batch emits only the keys it touched; they are merged into the snapshot table as a
    per-batch folder (merge on read: the snapshot is the largest seq per key over all
    folders), so a batch costs the size of the batch, not of the store. When the stream has
    drained, the folders are compacted into one snapshot version.
    """
    updates_dir = os.path.join(out_dir, "updates")
    writes = keyed.with_defaults(parquet_stream(spark, source, max_files_per_trigger)).select("key", "value", "seq")
    best = writes.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("_w"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("key", F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq")), updates_dir, batch_id)

    _start(best, process, os.path.join(out_dir, "_checkpoint"), mode="update")
    merged = keyed.latest_by_key(read_batches(spark, updates_dir))
    snapshot_dir = os.path.join(out_dir, "snapshot")
    merged.write.mode("overwrite").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
