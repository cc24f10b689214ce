"""Packing tokenized documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths, since a piece attends to itself only). Pieces are placed in order of falling
length. Among the open sequences where a piece fits under every capacity, it goes to the
one left with the smallest weighted norm of free capacity (rule ``norm``), or to the one
whose free capacity has the largest weighted dot product with the piece's demand (``dot``).

Documents longer than a sequence are cut so that only the first piece is short; full pieces
are sequences of their own. The other pieces are dealt into shards of a fixed size, packed
independently: each shard leaves a few sequences less than full, whatever the table's size.

Defined cases: a null text counts as empty and packs as its end token alone. Repeated rows
and null ids are packed like any others. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.bpe import publish_vocabulary, worker_encoder
from reelstat.session import write_once

SHARD_PIECES = 50_000


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32``: whole texts as pieces of at most ``capacity`` tokens."""
    vocabulary = publish_vocabulary(docs.sparkSession, vocabulary_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = encoder.encode(value.as_py()) + end
                size = len(ids) // 4
                edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    check.append(zlib.crc32(ids[4 * a : 4 * b]))
            numbers = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, check))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *numbers], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(
    lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float] = (1.0, 0.01, 0.01), rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of every piece; capacities are tokens, documents, attention cost.

    A piece that exceeds a capacity on its own gets a sequence of its own.
    """
    lengths = np.asarray(lengths, np.int64)
    full, weight = np.array(capacities, float), np.array(weights, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((3, 1024))  # share of each capacity left, by open sequence
    names, used = np.empty(1024, np.int64), np.zeros(len(lengths), np.int64)
    opened = made = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min(initial=0)
    slack = 1e-9
    for at, i in enumerate(order.tolist()):
        size = lengths[i]
        need = np.array([size, 1, size * size]) / full
        left = free[:, :opened]
        fits = (left[0] >= need[0] - slack) & (left[1] >= need[1] - slack) & (left[2] >= need[2] - slack)
        where = np.flatnonzero(fits)
        if len(where):
            some = left[:, where]
            score = -(weight @ (some - need[:, None]) ** 2) if rule == "norm" else (weight * need) @ some
            bin_ = int(where[score.argmax()])
        else:
            if opened == free.shape[1]:
                free, names = np.concatenate([free, np.empty_like(free)], axis=1), np.concatenate([names, np.empty_like(names)])
            bin_, names[opened], free[:, opened] = opened, made, 1.0
            opened, made = opened + 1, made + 1
        sequence[i], offset[i] = names[bin_], used[names[bin_]]
        used[names[bin_]] += size
        free[:, bin_] -= need
        if at % 512 == 511:  # close sequences that no piece can enter any more
            open_ = np.flatnonzero((free[0, :opened] >= shortest / full[0] - slack) & (free[1, :opened] >= 1 / full[1] - slack))
            free[:, : len(open_)], names[: len(open_)] = free[:, open_], names[open_]
            opened = len(open_)
    return sequence, offset


def _pack_shard(capacities: tuple[float, float, float], rule: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        sequence, rows["offset"] = best_fit(rows["length"].to_numpy(), capacities, rule=rule)
        rows["sequence_id"] = 2 * (rows["shard"].astype("int64") * 2**32 + sequence)
        return rows.drop(columns=["shard", "row"])

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    most_documents: int | None = None,
    most_attention: int | None = None,
    rule: str = "norm",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.

    Without their own limits, documents and attention cost are bounded by the tokens alone.
    """
    pieces = write_once(token_pieces(docs, vocabulary_path, capacity, end_id, key, text), "token-pieces")
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = pieces.filter(F.col("length") == capacity).select("*", F.lit(0).cast("long").alias("offset"), (2 * F.col("row") + 1).alias("sequence_id")).drop("row")
    rest = pieces.filter(F.col("length") < capacity)
    shards = max(1, -(-rest.count() // SHARD_PIECES))
    capacities = (capacity, most_documents or capacity, most_attention or capacity**2)
    schema = rest.drop("row").schema.add("offset", "long").add("sequence_id", "long")
    packed = rest.withColumn("shard", F.pmod("row", F.lit(shards))).groupBy("shard").applyInPandas(_pack_shard(capacities, rule), schema)
    return full.unionByName(packed).select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
