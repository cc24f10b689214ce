"""Phrases whose words belong together, by best-first branch and bound.

A phrase of ``a`` occurrences is as strong as its weakest cut: cut into parts that occur
``l`` and ``r`` times, it scores ``2 a / (l + r)``. Phrases grow word by word. What is known
of the shorter phrases inside a longer one bounds its score: it occurs at most as often as
each of them, and no cut can leave fewer than ``a`` occurrences beside the first or the last
word. Only phrases whose bound reaches the current level are counted. Levels go from high to
low, and a language is settled once enough surviving phrases score at its level or above:
nothing left uncounted can outrank them. A phrase that mostly occurs inside a longer one is
dropped, so a phrase is also counted if it could take out one that reaches the level.

Texts are read once per phrase length and level. Tasks look up the counts of shorter phrases
in tables of a fixed size, in which several phrases may share an entry. An entry holds the
bound that is safe for all of them, so sharing costs time but never a phrase. Counts are
exact and stay distributed. Phrases are told apart by 64-bit hashes until they are named.

Defined cases: a null text counts as empty, and a null language as ``und``. Copies of a text
count as often as they occur. Languages without phrases that are frequent enough have no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.words import Splitter, Words, blocks, chain
from reelstat.session import write_once

SEPARATORS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
SCORE = 2_000_000  # twice the best score, as scores are whole numbers
MOST_SLOT_BITS = 24
SIZES = np.concatenate([[0], 1.12 ** np.arange(255)])  # counts as one byte; the last one is over 10^12


# Safe bounds of the counts of frequent phrases, by number of words and hash: the least count
# of single words, the largest of longer phrases, and 0 where there is none.
Bounds = dict[int, Broadcast]


def _look_up(table: Broadcast, keys: np.ndarray) -> np.ndarray:
    slots = table.value
    return SIZES[slots[keys >> np.uint64(65 - len(slots).bit_length())]]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], Words]]:
    """Blocks of ``text`` in one ``language``, with their words."""
    splitter = Splitter(SEPARATORS, BREAKS, lower=True)
    for batch in batches:
        yield from _blocks_of(batch, splitter)


def _blocks_of(batch: pa.RecordBatch, splitter: Splitter) -> Iterator[tuple[str, list[bytes], Words]]:
    languages = batch.column("language")
    for language in languages.unique().to_pylist():
        texts = batch.filter(pc.equal(languages, language)).column("text").cast(pa.binary()).to_pylist()
        for a, b in blocks(texts):
            words = splitter.split(texts[a:b])
            if len(words.keys):
                yield language, texts[a:b], words


def _grow(language: str, keys: np.ndarray, size: int) -> list[np.ndarray]:
    """Hashes of the phrases of one to ``size`` words that start at each word, told apart by language."""
    own = int.from_bytes(hashlib.sha256(language.encode()).digest()[:8], "little")
    grown = [chain(keys, np.full(len(keys), own, np.uint64))]
    for k in range(1, size):
        grown.append(chain(grown[-1][:-1], keys[k:]))
    return grown


def _whole(follows: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` words in a row stand in one piece."""
    count = max(0, len(follows) - size + 1)
    return reduce(np.logical_and, [follows[k : k + count] for k in range(1, size)], np.ones(count, bool))


def _reaches(most: np.ndarray, end: np.ndarray, level: int) -> np.ndarray:
    """Whether a phrase with at most ``most`` occurrences, beside a first or last word with at least
    ``end``, can score ``level`` or take out a shorter one that does (it needs four fifths of its count)."""
    return (most > 0) & (SCORE * most * (1 + 1e-9) >= 0.8 * level * (most + end))


def frontier(grown: list[np.ndarray], follows: np.ndarray, bounds: Bounds, size: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """``(worth counting, most occurrences)`` of the phrase of ``size`` words at each word."""
    word = _look_up(bounds[1], grown[0])
    if size == 2:
        return _whole(follows, 2) & (word[:-1] > 0) & (word[1:] > 0), np.minimum(word[:-1], word[1:])
    most = np.where(_whole(follows, 2), _look_up(bounds[2], grown[1]), 0)
    for k in range(3, size + 1):
        most = np.minimum(most[:-1], most[1:])
        worth = _whole(follows, k) & _reaches(most, np.minimum(word[: 1 - k], word[k - 1 :]), level)
        if k < size:  # what was not counted keeps the bound from its parts
            most = np.where(worth, _look_up(bounds[k], grown[k - 1]), most)
    return worth, most


def _tally(keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
    found, times = np.unique(keys, return_counts=True)
    return pa.array(found.view(np.int64)), pa.array(times)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, _, words in _by_language(batches):
        keys, n = _tally(_grow(language, words.keys, 1)[0])
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys)).dictionary_encode().cast(pa.string()), keys, n], ["language", "key", "n"])


def count_phrases(docs: DataFrame, bounds: Bounds, size: int, level: int, least: int) -> DataFrame:
    """``key, n`` of the phrases of ``size`` words on the frontier that occur ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, _, words in _by_language(batches):
            if len(words.keys) >= size:
                grown = _grow(language, words.keys, size)
                worth, _ = frontier(grown, words.follows, bounds, size, level)
                yield pa.RecordBatch.from_arrays(list(_tally(grown[-1][worth])), ["key", "n"])

    counted = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return write_once(counted.filter(F.col("n") >= least), "phrase-counts")


def _table(counts: DataFrame, best: Callable) -> Broadcast:
    """One byte per slot: the largest or smallest count there, rounded to the safe side.

    There are many more slots than phrases, up to ``2 ** MOST_SLOT_BITS``, which bounds the table.
    """
    bits = min(MOST_SLOT_BITS, 4 + counts.count().bit_length())
    slot = F.shiftrightunsigned("key", 64 - bits).cast("int").alias("slot")
    found = counts.groupBy(slot).agg(best("n").alias("n")).toArrow()
    table = np.zeros(1 << bits, np.uint8)
    n = found["n"].to_numpy().astype(float)
    up = best is F.max
    table[found["slot"].to_numpy()] = np.searchsorted(SIZES, n, "left") if up else np.searchsorted(SIZES, n, "right") - 1
    return counts.sparkSession.sparkContext.broadcast(table)


def _name_phrases(docs: DataFrame, bounds: Bounds, level: int) -> DataFrame:
    """``language, phrase, key, parts, inner`` of every phrase on the frontier.

    ``parts`` has the hashes of both parts of each cut, ``inner`` those of the phrases one word shorter.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, _, words in _by_language(batches):
            grown = _grow(language, words.keys, min(LONGEST, len(words.keys)))
            lowered, phrases = words.joined.lower(), []
            for size in range(2, len(grown) + 1):
                worth, _ = frontier(grown, words.follows, bounds, size, level)
                most = _look_up(bounds[size], grown[size - 1])
                if size == 2:  # a pair takes out nothing shorter, so it must reach the level itself
                    word = _look_up(bounds[1], grown[0])
                    worth &= SCORE * most * (1 + 1e-9) >= level * (word[:-1] + word[1:])
                at = np.flatnonzero(worth & (most > 0))
                at = at[np.unique(grown[size - 1][at], return_index=True)[1]]
                phrases += [b" ".join(lowered[a:b].split()) for a, b in zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())], ["language", "text"])

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = pa.struct([("cut", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])
        for language, texts, words in _by_language(batches):
            grown = [g.view(np.int64).tolist() for g in _grow(language, words.keys, min(LONGEST, len(words.keys)))]
            keys, parts, inner = [], [], []
            for at, size in zip((np.cumsum(words.sizes) - words.sizes).tolist(), words.sizes.tolist(), strict=True):
                keys.append(grown[size - 1][at])
                parts.append([{"cut": k, "left": grown[k - 1][at], "right": grown[size - k - 1][at + k]} for k in range(1, size)])
                inner.append(grown[size - 2][at : at + 2])
            columns = [pa.array([language] * len(texts)), pa.array(texts).cast(pa.string()), pa.array(keys, pa.int64()), pa.array(parts, pa.list_(cut)), pa.array(inner, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["language", "phrase", "key", "parts", "inner"])

    named = docs.mapInArrow(name, "language string, text string").distinct()
    return named.mapInArrow(take_apart, "language string, phrase string, key long, parts array<struct<cut: int, left: long, right: long>>, inner array<long>")


def _survivors(named: DataFrame, counts: DataFrame, level: int) -> DataFrame:
    """``language, phrase, a, l, r, score`` of the phrases that reach the level and are not dropped."""
    known = write_once(named.join(counts.withColumnRenamed("n", "a"), "key"), "named-phrases")
    cuts = known.select("language", "phrase", "key", "a", F.size("parts").alias("cuts"), F.inline("parts"))
    left, right = counts.toDF("left", "l"), counts.toDF("right", "r")
    # Decimals, since the product may exceed 64 bits.
    score = F.expr(f"(cast(a as decimal(20)) * {SCORE}) div (cast(l as decimal(20)) + r)").alias("score")
    scored = cuts.join(left, "left").join(right, "right").select("language", "phrase", "key", "a", "cuts", F.struct(score, "cut", "l", "r").alias("found"))
    weakest = scored.groupBy("language", "phrase", "key", "a", "cuts").agg(F.min("found").alias("found"), F.count(F.lit(1)).alias("known"))
    # A cut with an uncounted part means that the phrase cannot reach the level.
    weakest = weakest.filter((F.col("known") == F.col("cuts")) & (F.col("found.score") >= level))
    longer = known.filter(F.size("parts") > 1).select(F.explode("inner").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    inside = F.expr("cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * 80")
    left_over = weakest.join(longer, "key", "left").filter(~F.coalesce(inside, F.lit(False)))
    return write_once(left_over.select("language", "phrase", "a", "found.l", "found.r", "found.score"), "phrases")


def mine_collocations(
    docs: DataFrame, top: int = 2000, least: int = 30, levels: tuple[int, ...] = (200_000, 2_000, 0), text: str = "text", language: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two to four words per language that occur at least ``least`` times:
    ``language, rank, phrase, a, l, r, n, score``. ``levels`` fall to 0."""
    own = F.coalesce(docs[language].cast("string"), F.lit("und")).alias("language")
    rows = docs.select(own, F.coalesce(docs[text], F.lit("")).alias("text"))
    words = write_once(rows.mapInArrow(_count_words, "language string, key long, n long").groupBy("language", "key").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    counts = words.filter(F.col("n") >= least).select("key", "n")
    bounds = {1: _table(counts, F.min)}
    pairs = count_phrases(rows, bounds, 2, 0, least)
    bounds[2] = _table(pairs, F.max)

    best, unsettled = [], rows
    for level in levels:
        tables = [counts, pairs]
        for size in range(3, LONGEST + 1):
            tables.append(count_phrases(unsettled, bounds, size, level, least))
            bounds[size] = _table(tables[-1], F.max)
        found = _survivors(_name_phrases(unsettled, bounds, level), reduce(DataFrame.union, tables), level)
        enough = found.groupBy("language").agg(F.count(F.lit(1)).alias("survivors")).filter(F.col("survivors") >= (top if level else 0)).select("language")
        enough = write_once(enough, "settled-languages")
        for size in range(3, LONGEST + 1):
            bounds.pop(size).destroy()
        best.append(found.join(enough, "language", "left_semi"))
        if not level:
            break
        unsettled = unsettled.join(enough, "language", "left_anti")
        if unsettled.isEmpty():
            break
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, best).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "language").select("language", "rank", "phrase", "a", "l", "r", "n", "score")
