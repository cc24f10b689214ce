"""Near-duplicate detection on 64-bit SimHash fingerprints with vantage-point trees.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have
it. Texts are linked when their fingerprints differ in at most ``distance`` bits, and links
are transitive.

Equal fingerprints are merged first. The distinct ones are dealt into shards: the 64 bits
are cut into ``distance + agreed`` segments, and two fingerprints within ``distance`` bits
are at Hamming distance zero on ``agreed`` of them at least, so they meet in the shard of
those segments. A shard is searched with a vantage-point tree: each node splits its points
by Hamming distance to a vantage point, and a query enters a branch only if the triangle
inequality allows a match there, both branches when it lies near the boundary. Shards with
more than ``shard_rows`` fingerprints are dealt on into cells, so that each pair of parts
meets in one task. Searches return links that keep points connected, not all pairs.

Defined cases: null texts, and texts without words, have fingerprint zero, which is linked
like any other. Fewer words than a shingle make one shingle. Null ids take part; they get
the component of their fingerprint's other rows, or null if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.components import component_labels
from reelstat.session import write_once

HASH_SEED = 42
LEAF = 16
BLOCK = 1024


def fingerprint(text: str | None, words: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    # bytes.lower() and bytes.split() treat exactly A-Z and the six ASCII white-space bytes.
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    stops = ends[words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        total += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return fingerprints(text)


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of ``left[i]`` and ``right[i]``; the smallest label stays."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent != (up := parent[parent])).any():
            parent = up
        labels = parent[labels]


def _tree(points: np.ndarray, rows: np.ndarray):
    """A leaf is an array of rows; a node is (vantage point, radius, inner, outer)."""
    if len(rows) <= LEAF:
        return rows
    vantage = points[rows[0]]
    away = np.bitwise_count(points[rows] ^ vantage)
    radius = int(np.median(away))
    inner = away <= radius
    if inner.all():
        inner = away < radius
        radius -= 1
        if not inner.any():
            return rows
    return vantage, radius, _tree(points, rows[inner]), _tree(points, rows[~inner])


def _search(node, points: np.ndarray, queries: np.ndarray, distance: int, labels: np.ndarray) -> np.ndarray:
    if isinstance(node, tuple):
        vantage, radius, inner, outer = node
        away = np.bitwise_count(points[queries] ^ vantage).astype(np.int64)
        labels = _search(inner, points, queries[away <= radius + distance], distance, labels)
        return _search(outer, points, queries[away > radius - distance], distance, labels)
    for i in range(0, len(queries), 4096):
        some = queries[i : i + 4096]
        for j in range(0, len(node), BLOCK):
            leaf = node[j : j + BLOCK]
            at, to = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[leaf]) <= distance)
            labels = _merge(labels, some[at], leaf[to])
    return labels


def linked_classes(points: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first position of a fingerprint that it is linked with."""
    rows = np.arange(len(points))
    return _search(_tree(points, rows), points, rows, distance, rows)


def _segment_masks(distance: int, agreed: int) -> list[int]:
    """Bit masks of every choice of ``agreed`` segments, as signed 64-bit numbers."""
    cuts = np.linspace(0, 64, distance + agreed + 1).astype(int)
    segments = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [int(np.uint64(sum(some)).astype(np.int64)) for some in combinations(segments, agreed)]


def _links(distance: int):
    """Search every shard of a partition sorted by shard; yields ``left, right`` ids."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(table: np.ndarray) -> pa.RecordBatch:
            shards, prints, ids = table
            edges = np.flatnonzero(np.diff(shards, prepend=shards[0] - 1, append=shards[-1] + 1))
            left, right = [], []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a > 1:
                    first = linked_classes(prints[a:b].view(np.uint64), distance)
                    joined = np.flatnonzero(first != np.arange(b - a))
                    left.append(ids[a:b][first[joined]])
                    right.append(ids[a:b][joined])
            none = np.empty(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *left])), pa.array(np.concatenate([none, *right]))], ["left", "right"])

        for batch in batches:
            table = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            if not table.shape[1]:
                continue
            # The last shard of a batch may go on in the next one.
            last = int(np.searchsorted(table[0], table[0][-1]))
            if last or (held and held[0][0][0] != table[0][0]):
                yield found(np.concatenate([*held, table[:, :last]], axis=1))
                held = []
            held.append(table[:, last:])
        if held:
            yield found(np.concatenate(held, axis=1))

    return search


def near_links(prints: DataFrame, distance: int = 4, shard_rows: int = 50_000) -> DataFrame:
    """Links ``left, right`` between ids of distinct fingerprints (``print``, ``id``).

    The number of segments that must agree grows with the table, so that shards of evenly
    spread fingerprints stay small.
    """
    count = prints.count()
    agreed = 1
    while count / 2 ** (64 * agreed / (distance + agreed)) > 2000:
        agreed += 1
    masks = _segment_masks(distance, agreed)
    # A shard is named by a hash of its segments; a shared name costs time, never a link.
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    dealt = prints.select(F.explode(keys).alias("shard"), "print", "id")
    large = write_once(dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > shard_rows), "large-shards")
    if not large.isEmpty():
        parts = F.ceil(F.coalesce("n", F.lit(0)) / F.lit(shard_rows / 2)).cast("int")
        own = F.pmod(F.xxhash64("id"), F.greatest("parts", F.lit(1))).cast("int")
        cell = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "own").alias("a"), F.greatest(p, "own").alias("b")))
        split = dealt.join(large, "shard", "left").withColumn("parts", parts).withColumn("own", own)
        cells = F.when(F.col("parts") > 1, F.filter(cell, lambda c: c["a"] != c["b"])).otherwise(F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"))))
        dealt = split.withColumn("cell", F.explode(cells)).select(
            F.when(F.col("parts") > 1, F.xxhash64("shard", "cell.a", "cell.b")).otherwise(F.col("shard")).alias("shard"), "print", "id"
        )
    return dealt.repartition("shard").sortWithinPartitions("shard", "id").mapInArrow(_links(distance), "left long, right long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``key, fingerprint, component_id``: one row per row of ``docs``."""
    marked = write_once(docs.select(docs[key].alias("id"), fingerprint_column(docs[text], words).alias("print")), "fingerprints")
    distinct = write_once(marked.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    labels = component_labels(near_links(distinct.filter("id is not null"), distance)).withColumnRenamed("node", "id")
    classes = distinct.join(labels, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return marked.join(classes, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group.

    Rows without an id cannot be told apart and stay. Rows that share id stay or go together.
    """
    judged = near_duplicates(docs, key, text, words, distance)
    gone = judged.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)
