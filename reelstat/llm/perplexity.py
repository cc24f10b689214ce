"""Quality classification by perplexity under a model of trusted text.

An interpolated modified Kneser-Ney model over the bytes of all trusted text gives every
document a perplexity. A document whose perplexity exceeds a high quantile of the trusted
documents' in its language is rejected.

The count tables grow with the trusted text and stay distributed. The probability of a byte
after its context is a product of weights of the strings that end there, so one join is
enough: documents are gathered into blocks, each block asks for its distinct strings once,
and the weights that the join finds come back to the block.

Defined cases: null and empty texts have no perplexity and are rejected. A document whose
language is null or has no trusted text is held to the loosest threshold of any language.
Without any trusted text every byte is equally likely, and only empty texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import write_once

ORDER = 5
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 32 << 20
BROADCAST_BYTES = 128 << 20
START = b"\n" * (ORDER - 1)


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Non-empty texts, some megabytes at a time: ``(strings, lengths)``, where ``strings`` has
    the code of the five-byte string that ends at each byte. Line breaks stand before a text."""
    some, size = [], 0
    for text in texts.cast(pa.binary()):
        some.append(text.as_py())
        size += len(some[-1])
        if size >= SLICE_BYTES:
            yield _strings(some)
            some, size = [], 0
    if some:
        yield _strings(some)


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts])
    own = np.frombuffer(START + START.join(texts), np.uint8)
    code = np.zeros(len(own) - ORDER + 1, np.int64)
    for i in range(ORDER):
        code = code << 8 | own[i : i + len(code)]
    starts = np.cumsum(lengths[:-1]) + np.arange(len(texts) - 1) * len(START)
    between = (starts[:, None] + np.arange(len(START))).ravel()
    return np.delete(code, between), lengths


def shorter(code, size: int):
    """Key of the last ``size`` bytes of each string; a leading one tells the sizes apart."""
    return code & ((1 << 8 * size) - 1) | 1 << 8 * size


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for code, _ in slices(batch.column(0)):
            place, found = pd.factorize(code)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(place))], ["gram", "n"])


def _cut(level: DataFrame) -> Column:
    """What is taken from counts of one, two and more (Chen and Goodman)."""
    t = [max(1, n) for n in level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
    base = t[0] / (t[0] + 2 * t[1])
    one, two, more = (max(0.05, min(k - 0.05, k - (k + 1) * base * t[k] / t[k - 1])) for k in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _key(gram: str, size: int) -> Column:
    return F.col(gram).bitwiseOR(F.lit(1 << 8 * size)).alias("key")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``key, gain, back`` per string of up to five bytes, in bits.

    ``back`` is the share that the string, as a context, leaves to shorter contexts. ``gain``
    is what having seen the string adds to the probability that shorter ones give its last
    byte. Below the highest order, a string counts as often as different bytes precede it.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("gram")
        levels.append(write_once(levels[-1].groupBy(suffix).agg(F.count(F.lit(1)).alias("n")), "continuations"))
    weights, lower = [], None
    for size, level in enumerate(reversed(levels), start=1):
        cutted = level.select("gram", "n", _cut(level).alias("cut"), F.shiftright("gram", 8).alias("context"))
        contexts = cutted.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("back"))
        seen = cutted.join(contexts, "context")
        if lower is None:
            seen = seen.withColumn("lower", F.lit(1 / 256))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))
            seen = seen.withColumn("suffix", suffix).join(lower, "suffix")
        rest = F.col("back") * F.col("lower")
        p = (F.col("n") - F.col("cut")) / F.col("total") + rest
        seen = write_once(seen.select("gram", "context", "back", p.alias("p"), F.log2(p / rest).alias("gain")), "probabilities")
        lower = seen.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        weights.append(seen.select(_key("gram", size), "gain", F.lit(0.0).alias("back")))
        left = seen.groupBy("context").agg(F.first("back").alias("back"))
        weights.append(left.select(_key("context", size - 1), F.lit(0.0).alias("gain"), F.log2("back").alias("back")))
    both = reduce(DataFrame.union, weights).groupBy("key")
    return write_once(both.agg(F.sum("gain").cast("float").alias("gain"), F.sum("back").cast("float").alias("back")), "weights")


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block's distinct strings of each size; blocks come one after the other."""
    held, found = None, np.empty(0, np.int64)
    for batch in batches:
        blocks = batch.column("block")
        for block in blocks.unique().to_pylist():
            if block != held:
                yield _every_size(held, found)
                held, found = block, np.empty(0, np.int64)
            for code, _ in slices(batch.filter(pc.equal(blocks, block)).column("text")):
                found = np.union1d(found, pd.unique(code))
    yield _every_size(held, found)


def _every_size(block: int | None, code: np.ndarray) -> pa.RecordBatch:
    keys = np.unique([shorter(code, size + 1) for size in range(ORDER)] + [shorter(code >> 8, size) for size in range(ORDER)])
    return pa.RecordBatch.from_arrays([pa.array([block] * len(keys), pa.int64()), pa.array(keys)], ["block", "key"])


def _measure(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Perplexity of a block's texts: two to the mean cost of a byte in bits."""
    weights = weights.sort_by("key")
    keys = np.append(weights["key"].to_numpy(), np.iinfo(np.int64).max)
    gain, back = (np.append(weights[c].to_numpy(), 0).astype(np.float64) for c in ("gain", "back"))

    def weigh(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, values[at], 0)

    out = []
    for code, lengths in slices(texts["text"]):
        place, found = pd.factorize(code)
        bits = np.full(len(found), 8.0)
        for size in range(ORDER):
            bits -= weigh(gain, shorter(found, size + 1)) + weigh(back, shorter(found >> 8, size))
        out.append(np.add.reduceat(bits[place], np.cumsum(lengths) - lengths) / lengths)
    perplexity = 2 ** np.concatenate(out) if out else np.empty(0)
    return texts.drop_columns(["block", "text"]).append_column("perplexity", pa.array(perplexity, pa.float64()))


def perplexities(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``id, language, perplexity`` of ``id, language, text`` rows with non-empty texts."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    # Both readers of the blocks share this one shuffle of the texts.
    blocks = rows.select(block, "id", "language", "text").repartition("block").sortWithinPartitions("block")
    found = blocks.mapInArrow(_wanted, "block long, key long").join(weights, "key").select("block", "key", "gain", "back")
    schema = rows.select("id", "language", F.lit(0.0).alias("perplexity")).schema
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_measure, schema)


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", quantile: float = 0.99) -> DataFrame:
    """``key, perplexity, threshold, kept``; ``trusted`` holds keys of trusted documents."""
    rows = docs.select(docs[key].alias("id"), docs[language].alias("language"), docs[text].alias("text"))
    filled = rows.filter("text != ''")
    ids = write_once(trusted.select(F.col(key).alias("id")).distinct(), "trusted-ids")
    size = ids.agg(F.sum(F.octet_length(F.col("id").cast("string")) + 24)).first()[0] or 0
    # Sending the ids to the texts spares a shuffle of all texts; too many ids are joined by one.
    learned = filled.join(F.broadcast(ids) if size <= BROADCAST_BYTES else ids, "id", "left_semi").select("text")
    counts = write_once(learned.mapInArrow(_count_strings, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "string-counts")

    measured = write_once(perplexities(filled, kneser_ney(counts)), "perplexities")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("threshold")
    limits = write_once(measured.join(ids, "id", "left_semi").groupBy("language").agg(limit), "thresholds")
    loosest = limits.agg(F.max("threshold")).first()[0]
    threshold = F.coalesce("threshold", F.lit(loosest).cast("double"), F.lit(float("inf")))
    judged = measured.join(limits.filter("language is not null"), "language", "left").select("id", "perplexity", threshold.alias("threshold"))
    empty = rows.filter("text is null or text = ''").select("id", F.lit(None).cast("double"), F.lit(None).cast("double"))
    return judged.union(empty).select(F.col("id").alias(key), "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))
