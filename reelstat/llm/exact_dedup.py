"""Exact deduplication of texts in three combining steps, with built-in expressions only.

Rows are combined where they lie (Spark's partial aggregation), then per digest and salt,
and salt winners once more per digest. Only digests held by very many rows are salted; a
digest's other rows meet in one group at once. Every step groups by the text itself beside
its digest, so two texts count as copies only when their whole content is equal.

Defined cases: a null text counts as empty, so null and empty texts are copies of each
other. Of equal texts the row with the largest id stays. Null ids lose against any other
id. Of rows equal in both text and id, exactly one stays. An empty table gives an empty
result. Other columns are carried along or ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import write_once

# A digest is salted when it covers over a thousandth of the rows and at least this many, so
# at most a thousand digests are.
LEAST_HOT_ROWS = 1000
SALTS = 64


def _digested(docs: DataFrame, key: str, text: str, carry: list[str]) -> DataFrame:
    """One fixed layout whatever the input's column names: ``k, t, digest, carried``."""
    body = F.coalesce(docs[text], F.lit(""))
    carried = F.struct(docs[key].alias("k"), *[docs[c].alias(f"c{i}") for i, c in enumerate(carry)])
    return docs.select(docs[key].alias("k"), body.alias("t"), F.sha2(body.cast("binary"), 256).alias("digest"), carried.alias("carried"))


def _hot_digests(digests: DataFrame) -> DataFrame:
    """Digests of very many rows: a thousand at most, since each covers over a thousandth."""
    least = max(LEAST_HOT_ROWS, digests.count() // 1000)
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least).select("digest", F.lit(True).alias("hot"))


def _combine(rows: DataFrame, hot: DataFrame, best: str) -> DataFrame:
    """``digest, t, best, n``: the winning ``best`` and the row count of each distinct text."""
    marked = rows.join(F.broadcast(hot), "digest", "left")
    cold = marked.filter(F.col("hot").isNull()).groupBy("digest", "t").agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("n"))
    salted = (
        marked.filter("hot")
        .withColumn("salt", F.pmod(F.xxhash64("k"), F.lit(SALTS)))
        .groupBy("digest", "salt", "t")
        .agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    merged = salted.groupBy("digest", "t").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    return cold.unionByName(merged)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row: ``key, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for this text and ``group_size`` the number
    of rows with this text.
    """
    rows = _digested(docs, key, text, [])
    # A second hash tells texts apart should two of one digest ever meet.
    check = F.xxhash64("t").alias("check")
    marks = write_once(rows.select("k", "digest", check), "text-digests")
    hot = write_once(_hot_digests(marks), "frequent-digests")
    groups = _combine(rows, hot, "k").select("digest", check, F.col("best").alias("keep_id"), F.col("n").alias("group_size"))

    # Rows of a frequent digest meet copies of its one group over as many tasks as salts.
    salt = F.when(F.col("hot"), F.pmod(F.monotonically_increasing_id(), F.lit(SALTS))).otherwise(F.lit(0))
    salts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    left = marks.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt.cast("int")).drop("hot")
    right = groups.join(F.broadcast(hot), "digest", "left").withColumn("salt", F.explode(salts)).drop("hot")
    judged = left.join(right, ["digest", "check", "salt"])

    # Number the rows that equal the winner, so that only one of repeated rows stays.
    wins = F.col("k").eqNullSafe(F.col("keep_id"))
    numbered = judged.filter(wins).withColumn("copy", F.row_number().over(Window.partitionBy("digest", "check", "k").orderBy("k")))
    lost = judged.filter(~wins).withColumn("copy", F.lit(0))
    return numbered.unionByName(lost).select(
        F.col("k").alias(key), "keep_id", "group_size", (F.col("copy") == 1).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    others = [c for c in docs.columns if c not in (key, text)]
    rows = _digested(docs, key, text, [text, *others])
    hot = write_once(_hot_digests(rows.select("digest")), "frequent-digests")
    # The text travels once, as the grouping key; whether it was null travels beside it.
    slim = rows.withColumn("carried", F.struct("carried.k", F.col("carried.c0").isNotNull().alias("c0"), *[f"carried.c{i + 1}" for i in range(len(others))]))
    best = _combine(slim, hot, "carried")
    places = {c: F.col(f"best.c{i + 1}") for i, c in enumerate(others)}
    places |= {key: F.col("best.k"), text: F.when(F.col("best.c0"), F.col("t"))}
    return best.select(*[places[c].alias(c) for c in docs.columns])
