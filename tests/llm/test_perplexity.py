from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelstat.llm import perplexity as px

TEXTS = ["the cat sat on the mat. " * 5, "The hat that the cat had!", "a rat, a bat & 12 é"]


def grams(text):
    own = px.START + text.encode()
    return [tuple(own[i : i + px.ORDER]) for i in range(len(text.encode()))]


def slow_model(texts):
    """Interpolated modified Kneser-Ney, straight from the definition, by tuples of bytes."""
    levels = {px.ORDER: Counter(g for t in texts for g in grams(t))}
    for n in range(px.ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def discount(n):
        t = [max(1, sum(v == k for v in levels[n].values())) for k in (1, 2, 3, 4)]
        y = t[0] / (t[0] + 2 * t[1])
        return [max(0.05, min(k - 0.05, k - (k + 1) * y * t[k] / t[k - 1])) for k in (1, 2, 3)]

    cuts = {n: discount(n) for n in levels}
    after = {n: defaultdict(dict) for n in levels}
    for n, level in levels.items():
        for g, c in level.items():
            after[n][g[:-1]][g[-1]] = c

    def odds(gram):
        if not gram:
            return 1 / 256
        n, lower = len(gram), odds(gram[1:])
        seen = after[n].get(gram[:-1])
        if not seen:
            return lower
        cut = lambda c: cuts[n][min(c, 3) - 1]
        own = seen.get(gram[-1], 0)
        return ((own - cut(own)) if own else 0) / sum(seen.values()) + sum(map(cut, seen.values())) / sum(seen.values()) * lower

    return lambda text: float(np.mean([-np.log2(odds(g)) for g in grams(text)]))


@pytest.mark.parametrize("slice_bytes", [1, 1 << 20])
def test_strings_end_at_every_byte_and_never_span_texts(monkeypatch, slice_bytes):
    monkeypatch.setattr(px, "SLICE_BYTES", slice_bytes)
    texts = ["abcdefg", "é", "x"]
    codes = [c for code, _ in px.slices(pa.array(texts)) for c in code.tolist()]
    assert codes == [int.from_bytes(bytes(g), "big") for t in texts for g in grams(t)]
    assert [n for _, lengths in px.slices(pa.array(texts)) for n in lengths] == [7, 2, 1]


@pytest.mark.parametrize(("block_bytes", "broadcast_bytes"), [(1 << 20, 1 << 20), (40, -1)])
def test_perplexity_matches_the_definition(spark, monkeypatch, block_bytes, broadcast_bytes):
    monkeypatch.setattr(px, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(px, "BROADCAST_BYTES", broadcast_bytes)
    docs = spark.createDataFrame([(i, t, "aa", 0) for i, t in enumerate([*TEXTS, "Zebra xq", None, ""])], "doc_id long, text string, lang string, gram int")
    trusted = spark.createDataFrame([(0,), (1,), (2,), (2,), (None,)], "doc_id long")
    got = {r.doc_id: r for r in px.judge_quality(docs, trusted, quantile=1.0).collect()}
    slow = slow_model(TEXTS)
    for i, t in enumerate([*TEXTS, "Zebra xq"]):
        assert got[i].perplexity == pytest.approx(2 ** slow(t), rel=1e-4)
    assert [got[i].kept for i in range(6)] == [True, True, True, False, False, False]


def test_odd_rows(spark):
    rows = [(1, "some text", None), (1, "some text", None), (None, "more text " * 50_000, "bb"), (3, None, None), (4, "", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long")
    assert sorted((r.doc_id or 0, r.kept) for r in px.judge_quality(docs, none).collect()) == [(0, True), (1, True), (1, True), (3, False), (4, False)]
    assert px.judge_quality(docs.limit(0), none).count() == 0


def test_low_quality_is_found_and_good_documents_stay(spark, sf):
    from reelstat.llm import queries

    labels = spark.read.parquet(f"{sf}/labels.parquet")
    got = queries.document_quality(spark, sf).join(labels, "doc_id").toPandas()
    assert got["kept"][got["quality"] == 1].mean() > 0.95
    assert got["kept"][got["quality"] == 0].mean() < 0.7
