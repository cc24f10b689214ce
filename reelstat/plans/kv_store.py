"""Key-value store jobs over ``kv_writes`` and ``kv_reads``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.timefn import utc_instant
from reelstat.operators import keyed as K
from reelstat.session import fresh_folder
from reelstat.sources.tables import read_table

# Arrival time at which the two-phase replay stops and restarts (UTC).
RESTART_CUTOFF = "2026-03-15 00:00:00"


def writes(spark: SparkSession, folder: str) -> DataFrame:
    """The write log with the store's defaults for omitted keys and values."""
    return K.with_defaults(read_table(spark, folder, "kv_writes"))


def reads(spark: SparkSession, folder: str) -> DataFrame:
    """The read log with the default key for omitted keys."""
    return K.read_keys(read_table(spark, folder, "kv_reads"))


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Final contents of the store: per key, the write with the largest seq."""
    return K.latest_by_key(writes(spark, folder).select("key", "value", "seq"))


def kv_store_replay(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the store's final contents once, answer all reads from them, return the contents.

    ``out_dir`` receives the tables ``snapshot`` and ``answers``.
    """
    out_dir = out_dir or fresh_folder(spark, "kv_store_replay")
    snapshot(spark, folder).write.mode("overwrite").parquet(os.path.join(out_dir, "snapshot"))
    stored = spark.read.parquet(os.path.join(out_dir, "snapshot"))
    answers = K.lookup(reads(spark, folder).select("request_id", "key"), stored).select("request_id", "key", "value")
    answers.write.mode("overwrite").parquet(os.path.join(out_dir, "answers"))
    return stored


def kv_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each read answered from the store's final contents; unknown keys give null."""
    return K.lookup(reads(spark, folder).select("request_id", "key"), snapshot(spark, folder)).select("request_id", "key", "value")


def kv_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each read answered with the value the store held at the moment of the read."""
    return K.lookup_as_of(reads(spark, folder), writes(spark, folder))


def kv_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: writes, distinct values, first and last write time and final value."""
    return K.key_history(writes(spark, folder))


def kv_read_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per web client: reads, reads that found their key, misses and hit rate."""
    return K.hit_rate(reads(spark, folder).select("client", "key"), snapshot(spark, folder))


def kv_heavy_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Keys taking a large share of the writes, with their write counts."""
    return K.heavy_keys(writes(spark, folder))


def kv_store_restart(spark: SparkSession, folder: str, out_dir: str | None = None, cutoff: str = RESTART_CUTOFF) -> DataFrame:
    """Replay in two phases around an arrival cut-off and return the final snapshot.

    Phase one applies writes received at or before ``cutoff`` and persists the snapshot
    (value and winning seq per key). Phase two starts from the persisted snapshot alone and
    applies only later arrivals; the filter on ``received_at`` is pushed into the scan, so
    earlier writes are not read again. A write wins only with a larger seq, so late and
    repeated rows cannot undo newer writes.
    """
    out_dir = out_dir or fresh_folder(spark, "kv_store_restart")
    stop = utc_instant(cutoff)
    raw = read_table(spark, folder, "kv_writes")
    phase_one = K.with_defaults(raw.filter(F.col("received_at") <= stop))
    snapshot_path = os.path.join(out_dir, "snapshot_at_stop")
    K.latest_by_key(phase_one.select("key", "value", "seq")).write.mode("overwrite").parquet(snapshot_path)

    persisted = spark.read.parquet(snapshot_path)
    later = K.with_defaults(read_table(spark, folder, "kv_writes").filter(F.col("received_at") > stop))
    final_path = os.path.join(out_dir, "snapshot_final")
    K.merge_snapshots(persisted, later).write.mode("overwrite").parquet(final_path)
    return spark.read.parquet(final_path)


def kv_value_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per store key: writes by value size band, to find keys storing large values."""
    return K.value_size_profile(writes(spark, folder))
