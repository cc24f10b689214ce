"""Language identification by prediction by partial matching.

For every language, byte contexts of up to ``depth`` bytes form a tree that counts which
byte follows. A text's code length under a language is the number of bits an arithmetic
coder driven by that tree would spend on it: each byte is predicted in its longest known
context, and a byte not seen there costs an escape and is predicted in the next shorter one
(escape probability ``distinct / (total + distinct)``, down to equal odds for all 256
values). Counts are frozen after training. The language with the shortest code wins.

The trees of all languages share their nodes, and a table gives each node's successor for
each byte, so that a text's code lengths are sums of table entries.

Defined cases: a text that is null or has no letter is ``und`` with score 0. With nothing
to learn from, every text is ``und``. Ties go to the language first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
RESULT = "lang_pred string, score double, bits_per_byte double"


def training_sample(labelled: DataFrame, text: str, language: str, texts_per_language: int = 400, chars_per_language: int = 3_200_000) -> pd.DataFrame:
    """A bounded sample, the same on every run: per language the distinct texts of smallest hash.

    Texts of any length are taken, at least one per language; the one that passes the limit on
    characters is cut there.
    """
    usable = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).filter("language is not null and text != ''")
    usable = usable.withColumn("hash", F.xxhash64("text"))
    # Copies are told apart by hash first, so that only the chosen texts are shuffled.
    order = Window.partitionBy("language").orderBy("hash")
    places = usable.select("language", "hash", F.length("text").alias("size")).distinct().withColumn("place", F.row_number().over(order))
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = places.filter(F.col("place") <= texts_per_language).select("language", "hash", (chars_per_language - before).alias("room")).filter("room > 0")
    found = usable.join(F.broadcast(chosen), ["language", "hash"])
    return found.select("language", F.substring("text", F.lit(1), F.col("room").cast("int")).alias("text")).distinct().toPandas()


def train(sample: pd.DataFrame, depth: int = 4, least: int = 4) -> dict:
    """Context trees of every language in ``sample`` (``language``, ``text``).

    ``least`` is how often a context must occur in the sample to become a node.
    """
    languages = sorted(sample["language"].unique())
    streams = [
        np.frombuffer(("\n" * depth).join(["", *sorted(sample.loc[sample["language"] == name, "text"])]).lower().encode(), np.uint8)
        for name in languages
    ]
    seen = np.unique(np.concatenate(streams)) if streams else np.empty(0, np.uint8)
    symbol = np.zeros(256, np.int64)  # 0 stands for every byte that the sample lacks
    symbol[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    streams = [symbol[s] for s in streams]

    def codes(stream: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(max(0, len(stream) - size + 1), np.int64)
        for i in range(size):
            out = out * width + stream[i : i + len(out)]
        return out

    # Nodes by depth: sorted codes of the contexts, numbered on from the root.
    levels, first = [np.zeros(1, np.int64)], [0]
    for size in range(1, depth + 1):
        found, times = np.unique(np.concatenate([codes(s, size) for s in streams] or [np.empty(0, np.int64)]), return_counts=True)
        first.append(first[-1] + len(levels[-1]))
        levels.append(found[times >= least])
    count = first[-1] + len(levels[-1])

    def node(code: np.ndarray, size: int) -> np.ndarray:
        """Numbers of contexts of one size, -1 where there is no such node."""
        if not len(levels[size]):
            return np.full(len(code), -1)
        at = np.minimum(np.searchsorted(levels[size], code), len(levels[size]) - 1)
        return np.where(levels[size][at] == code, first[size] + at, -1)

    step = np.zeros((count, width), np.int32)
    shorter = np.zeros(count, np.int64)
    for size, level in enumerate(levels):
        own = first[size] + np.arange(len(level))
        if size:
            shorter[own] = node(level % width ** (size - 1), size - 1)
        longer = node((level[:, None] * width + np.arange(width)).ravel(), size + 1).reshape(-1, width) if size < depth else np.full((len(level), width), -1)
        back = step[shorter[own]] if size else np.zeros((1, width), np.int32)
        step[own] = np.where(longer >= 0, longer, back)

    cost = np.zeros((count, width, len(languages)), np.float32)
    for k, stream in enumerate(streams):
        odds = np.full((1, width), 1 / 256)
        for size, level in enumerate(levels):
            own = first[size] + np.arange(len(level))
            grams, times = np.unique(codes(stream, size + 1), return_counts=True)
            at = node(grams // width, size)
            known = at >= 0
            counts = np.zeros((len(level), width))
            counts[at[known] - first[size], grams[known] % width] = times[known]
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            lower = odds if not size else np.exp2(-cost[shorter[own], :, k].astype(np.float64))
            both = np.maximum(total + kinds, 1)
            here = np.where(total > 0, np.where(counts > 0, counts / both, kinds / both * lower), lower)
            cost[own, :, k] = -np.log2(here)
    return {"languages": languages, "symbol": symbol.astype(np.int32), "step": step.ravel(), "cost": cost.reshape(-1, max(1, len(languages))), "width": width, "depth": depth}


def code_lengths(model: dict, texts: list[bytes]) -> np.ndarray:
    """Bits of each text under each language."""
    width, depth = model["width"], model["depth"]
    ends = np.cumsum([len(t) + depth for t in texts])
    # Line breaks stand before each text, as in training, so no context reaches into another text.
    gap = b"\n" * depth
    joined = model["symbol"][np.frombuffer(b"".join(gap + t for t in texts), np.uint8)]
    state = np.zeros(len(joined), np.int32)
    for back in range(depth, 0, -1):
        state[back:] = model["step"][state[back:] * width + joined[: len(joined) - back]]
    bits = model["cost"][state * width + joined].astype(np.float64)
    starts = np.concatenate([[0], ends[:-1]])
    for i in range(depth):
        bits[starts + i] = 0
    return np.add.reduceat(bits, starts, axis=0)


def _blocks(texts: list[bytes], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes, so that working arrays stay small."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def predict(text: Column, model: dict, spark) -> Column:
    """``struct(lang_pred, score, bits_per_byte)`` for whole texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known["languages"], UNKNOWN], dtype=object)
        for batch in batches:
            texts = [t.lower().encode() if t else b"" for t in batch]
            best, score, rate = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts))
            for a, b in _blocks(texts) if len(names) > 1 else ():
                bits = code_lengths(known, texts[a:b])
                best[a:b] = bits.argmin(1)
                least = bits.min(1)
                score[a:b] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                rate[a:b] = least / np.maximum(1, [len(t) for t in texts[a:b]])
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "bits_per_byte": rate})

    return judge(text)


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text", language: str = "lang", into: str = "language_found") -> DataFrame:
    """``docs`` with a struct column ``into``, learned from the rows of ``labelled``."""
    model = train(training_sample(labelled, text, language))
    spark = docs.sparkSession
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    found = docs.withColumn(into, predict(F.col(text), model, spark))
    return found.withColumn(into, F.when(F.col(text).rlike(r"\p{L}"), F.col(into)).otherwise(nothing))
