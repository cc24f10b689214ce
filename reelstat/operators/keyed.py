"""Key-value store analytics over a write log and a read log.

A write is ``(seq, key, value, written_at)``; the highest ``seq`` per key wins, whatever
order rows arrive in, so replaying, merging and streaming all reduce to ``max(seq)`` per
key. Omitted keys and values are replaced by the store's defaults before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.timefn import MICROS_PER_SECOND, floor_micros

# The store's defaults for an omitted key and an omitted value.
DEFAULT_KEY = "testkey"
DEFAULT_VALUE = "hello"


def with_defaults(writes: DataFrame, key_default: str = DEFAULT_KEY, value_default: str = DEFAULT_VALUE) -> DataFrame:
    return writes.withColumns(
        {"key": F.coalesce(F.col("key"), F.lit(key_default)), "value": F.coalesce(F.col("value"), F.lit(value_default))}
    )


def read_keys(reads: DataFrame, key_default: str = DEFAULT_KEY) -> DataFrame:
    return reads.withColumn("key", F.coalesce(F.col("key"), F.lit(key_default)))


def latest_by_key(writes: DataFrame) -> DataFrame:
    """Snapshot: per key, the value and seq of the write with the largest seq.

    ``max(struct(seq, value))`` combines map-side, so a key taking a large share of the
    writes is reduced before the shuffle; repeated rows cannot change the winner.
    """
    best = writes.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("_w"))
    return best.select("key", F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq"))


def merge_snapshots(*parts: DataFrame) -> DataFrame:
    """Merge snapshots or write batches, each ``(key, value, seq)``; the larger seq wins."""
    union = parts[0].select("key", "value", "seq")
    for p in parts[1:]:
        union = union.unionByName(p.select("key", "value", "seq"))
    return latest_by_key(union)


def lookup(reads: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each read with the snapshot's value for its key, or null for a key never written.

    A left equi-join: adaptive execution broadcasts a small snapshot, and otherwise splits a
    hot read key across tasks (the snapshot side has one row per key).
    """
    return reads.join(snapshot.select("key", "value"), "key", "left")


def hit_rate(reads: DataFrame, snapshot: DataFrame, by: str = "client") -> DataFrame:
    """Per ``by``: reads, reads whose key is in the snapshot, misses and hit rate."""
    keys = snapshot.select("key").withColumn("_hit", F.lit(True))
    joined = reads.join(keys, "key", "left")
    agg = joined.groupBy(by).agg(F.count(F.lit(1)).alias("reads"), F.count_if(F.col("_hit").isNotNull()).alias("hits"))
    return agg.select(by, "reads", "hits", (F.col("reads") - F.col("hits")).alias("misses"), (F.col("hits") / F.col("reads")).alias("hit_rate"))


def key_history(writes: DataFrame) -> DataFrame:
    """Per key: writes (distinct seq), distinct values, first and last write time, final value.

    Writes are made unique by seq, then aggregated per (key, value) and per key, so neither
    level needs a distinct aggregate and both combine map-side.
    """
    once = writes.select("seq", "key", "value", "written_at").dropDuplicates(["seq"])
    per_value = once.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("written_at").alias("_first"),
        F.max("written_at").alias("_last"),
        F.max("seq").alias("_seq"),
    )
    per_key = per_value.groupBy("key").agg(
        F.sum("_n").alias("writes"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_first").alias("first_written_at"),
        F.max("_last").alias("last_written_at"),
        F.max(F.struct("_seq", "value")).alias("_w"),
    )
    return per_key.select("key", "writes", "distinct_values", "first_written_at", "last_written_at", F.col("_w.value").alias("last_value"))


def heavy_keys(writes: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Keys taking at least ``report_share`` of all writes, with their write counts.

    Counts are exact (a partial-then-final count per key), so any tolerance on the estimate
    holds; the total comes from a scalar subquery evaluated once, not from a join.
    """
    once = writes.select("seq", "key").dropDuplicates(["seq"])
    counts = once.groupBy("key").agg(F.count(F.lit(1)).alias("approx_writes"))
    total = once.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_writes") >= total * F.lit(report_share))


def lookup_as_of(reads: DataFrame, writes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each read with the write of largest seq to its key at or before the read's time.

    An as-of join without sorting a whole key in one task. Time is cut into buckets:

    * per (key, bucket) the largest seq is aggregated, and a window over that small table
      carries the largest seq of all *earlier* buckets;
    * inside one (key, bucket), reads and writes are merged in time order (writes first at
      equal times) and a running max gives the best write so far;
    * the answer is the larger of the two.

    Only seqs are sorted and carried; the answers' values are fetched by seq at the end.
    Repeated writes need no removal before that, since a maximum ignores them.

    Reads in buckets without writes still get an entry in the bucket table, so the carried
    value is always found by an equi-join. The widest sort is one key's bucket.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    w = writes.select("key", "seq", F.col("written_at").alias("t"))
    w = w.withColumn("_b", floor_micros("t", width))
    r = reads.select("request_id", "key", F.col("read_at").alias("t")).withColumn("_b", floor_micros("t", width))
    best = F.col("seq")
    no_write = F.lit(None).cast(w.schema["seq"].dataType)
    buckets = w.select("key", "_b", best.alias("_w")).unionByName(r.select("key", "_b", no_write.alias("_w")))
    per_bucket = buckets.groupBy("key", "_b").agg(F.max("_w").alias("_w"))
    earlier = Window.partitionBy("key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("key", "_b", F.max("_w").over(earlier).alias("_carried"))
    events = w.select("key", "_b", "t", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("request_id"), best.alias("_w")).unionByName(
        r.select("key", "_b", "t", F.lit(1).alias("_kind"), "request_id", no_write.alias("_w"))
    )
    so_far = Window.partitionBy("key", "_b").orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = events.withColumn("_local", F.max("_w").over(so_far)).filter(F.col("_kind") == 1)
    answered = local.join(carried, ["key", "_b"], "left").select("request_id", "key", F.greatest("_local", "_carried").alias("seq"))
    used = answered.filter("seq is not null").select("seq").distinct()
    values = writes.select("seq", "value").join(used, "seq", "left_semi").dropDuplicates(["seq"])
    return answered.join(values, "seq", "left").select("request_id", "key", "value", "seq")


def value_size_profile(writes: DataFrame, large_bytes: int = 1024) -> DataFrame:
    """Per key over unique writes: how many stored an empty value, a value under
    ``large_bytes`` UTF-8 bytes and a larger one, and the largest value size.

    One partial-then-final aggregate per key, so a key taking many writes is combined on
    the map side.
    """
    once = writes.select("seq", "key", "value").dropDuplicates(["seq"])
    size = F.octet_length("value")
    return once.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(size == 0).alias("empty_values"),
        F.count_if((size > 0) & (size < large_bytes)).alias("small_values"),
        F.count_if(size >= large_bytes).alias("large_values"),
        F.max(size).cast("bigint").alias("max_value_bytes"),
    )
