"""Periodic runs: stretches of a text in which a few words repeat over and over.

A run is a maximal stretch of words with smallest period ``p`` and at least four periods.
Runs are found in near-linear time with string synchronising sets (Kempa and Kociumaka). At
each scale ``s`` (4, 8, 16, ... words) every window of ``s`` words has a hash, and a position
is chosen where its own window or the one ``s`` words on has the smallest hash of those
between. The choice depends on the next ``2 s`` words only, so a run repeats its chosen
positions in every period. Neighbouring chosen positions with equal next ``2 s`` words
therefore propose the periods from ``s`` up to ``2 s``, and each proposal is extended word by
word to its full length. Periods under four are found by comparing the text with itself a
few words on. Windows inside regions with a much smaller period are never chosen: their
runs are known from smaller scales.

Defined cases: a null or empty text has no words, no runs and an empty collapsed text.
Repeated rows each get the same result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import Splitter, blocks, chain

PERIODS = 4  # fewest periods of a run
WHITE = b" \t\n\x0b\x0c\r"
NEVER = np.uint64(2**64 - 1)
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _close_repeats(keys: np.ndarray, left: np.ndarray, period: int) -> np.ndarray:
    """``(start, length, period)`` of the regions in which words ``period`` apart are equal."""
    same = np.zeros(len(keys) + 1, bool)
    same[: max(0, len(keys) - period)] = (keys[:-period] == keys[period:]) & (left[:-period] > period)
    edges = np.flatnonzero(np.diff(same, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    real = lengths >= PERIODS * period
    if period > 1:  # 2 and 3 are prime: a smaller period could only be 1
        at = starts[real]
        real[real] = (keys[at] != keys[at + 1]) | (keys[at] != keys[at + period - 1])
    return np.stack([starts[real], lengths[real], np.full(real.sum(), period)], axis=1)


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries agree; looks at more and more of them at a time."""
    done, step = 0, 32
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 4 * step
    return len(a)


def _chosen(windows: np.ndarray, left: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own window or the one ``scale`` words on is the smallest between them."""
    least, width = windows, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    near, far = windows[:-scale], windows[scale:]
    least = np.minimum(least[: len(far)], far)
    return np.flatnonzero(((near == least) | (far == least)) & (least != NEVER) & (left[: len(far)] >= 2 * scale))


def find_runs(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run in texts that lie one after the other.

    ``keys`` has one number per word and ``sizes`` the number of words of each text.
    """
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(keys))
    found = [_close_repeats(keys, left, period) for period in (1, 2, 3)] if len(keys) > 3 else []
    place, whole, scale = np.arange(len(keys)), left, 4
    one = chain(keys, np.full(len(keys), 1, np.uint64))
    windows = chain(chain(one, np.roll(one, -1)), np.roll(chain(one, np.roll(one, -1)), -2))
    size = np.repeat(sizes, sizes)
    while True:
        long = size >= PERIODS * scale
        if not long.any():
            break
        if not long.all():
            place, whole, windows, size = place[long], whole[long], windows[long], size[long]
        context = chain(windows, np.roll(windows, -scale))
        known = np.concatenate(found)
        known = known[(PERIODS * known[:, 2] <= scale) & (known[:, 1] >= scale)]
        usable = windows
        if len(known):
            inside = np.zeros(len(keys) + 1, np.int32)
            np.add.at(inside, known[:, 0], 1)
            np.add.at(inside, known[:, 0] + known[:, 1] - scale + 1, -1)
            usable = np.where(np.cumsum(inside)[place] > 0, NEVER, windows)
        chosen = _chosen(usable, whole, scale)
        order = chosen[np.argsort(context[chosen], kind="stable")]
        a, b = order[:-1], order[1:]
        apart = b - a
        near = (context[a] == context[b]) & (apart >= scale) & (apart < 2 * scale) & (apart < whole[a])
        found.append(_extended(keys, ends, sizes, place[a[near]], apart[near], scale))
        windows, scale = context, 2 * scale
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _extended(keys: np.ndarray, ends: np.ndarray, sizes: np.ndarray, at: np.ndarray, period: np.ndarray, scale: int) -> np.ndarray:
    """The runs around proposed places; proposals within ``2 scale`` of each other share one."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
    runs = []
    for i, p in zip(at[first].tolist(), period[first].tolist(), strict=True):
        text = np.searchsorted(ends, i, "right")
        low, high = int(ends[text] - sizes[text]), int(ends[text])
        after = _alike(keys[i : high - p], keys[i + p : high])
        before = _alike(keys[low:i][::-1], keys[low + p : i + p][::-1])
        if before + after + p >= PERIODS * p:
            runs.append((i - before, before + after + p, p))
    return np.unique(np.array(runs, np.int64).reshape(-1, 3), axis=0)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6) -> DataFrame:
    """``key, runs, collapsed`` of every row.

    ``runs`` lists all runs of at least ``least_words`` words as ``start, length, period`` in
    words, by start and then period. ``collapsed`` has the text's words joined by single
    spaces, with only the first period of every run.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(WHITE)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for a, b in blocks(texts):
                words = splitter.split(texts[a:b])
                ends = np.cumsum(words.sizes)
                runs = find_runs(words.keys, words.sizes)
                runs = runs[runs[:, 1] >= least_words]
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                owner = np.searchsorted(ends, runs[:, 0], "right")
                edges = np.searchsorted(owner, np.arange(b - a + 1))
                out = [b" ".join(t.split()) for t in texts[a:b]]
                for i in np.unique(owner).tolist():
                    low = int(ends[i] - words.sizes[i])
                    kept = np.ones(words.sizes[i], bool)
                    for start, length, period in runs[edges[i] : edges[i + 1]].tolist():
                        kept[start - low + period : start - low + length] = False
                    out[i] = b" ".join(w for w, k in zip(texts[a + i].split(), kept.tolist(), strict=True) if k)
                start = runs[:, 0] - (ends - words.sizes)[owner]
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], listed, pa.array(out).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", key)


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of runs, the run with the most periods, and digests of all runs and
    of the collapsed text. Of runs with equally many periods the first one counts."""
    found = collapse_runs(docs, key, text)
    # Whole-number products compare length / period exactly.
    more = "b.length * a.period - a.length * b.period"
    most = F.expr(f"array_sort(runs, (a, b) -> cast(sign(coalesce(nullif({more}, 0), nullif(a.start - b.start, 0), a.period - b.period)) as int))")
    top = F.get(most, F.lit(0))
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("top", top).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
