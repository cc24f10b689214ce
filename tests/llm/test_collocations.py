"""Phrase mining, compared with a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstat.llm import collocations


def every_phrase(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, language in rows:
        language = language or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[language] += len(words)
            counts[language].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for language, n in counts.items():
        frequent = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * n[p[i : i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((language, place, phrase.decode(), -a, left, right, totals[language], -score))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    """Random words with phrases that often occur together, made up for this test."""
    rng = random.Random(4)
    common = ["New York", "kind of, sort of", "in the long run", "é ü ö", "by and large by and large"]
    rows = [(None, "en"), ("", None), ("one", "en"), (" \t\n.,", "fr")]
    for i in range(900):
        words = [rng.choice(common) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", ".", "\r\n"]), rng.choice(["en", "en", "de", None])))
    return rows + rows[50:60] * 20


@pytest.mark.parametrize(("top", "levels"), [(5, (500_000, 20_000, 0)), (40, (900_000, 300_000, 0)), (10**6, (0,))])
def test_phrases_match_brute_force(spark, top, levels):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, name, "x", 1) for t, name in rows], "text string, lang string, language string, n int")
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, top, 8, levels).collect())
    assert got == every_phrase(rows, top, 8)


def test_shared_slots_lose_nothing(spark, monkeypatch):
    """With 64 slots for thousands of phrases, bounds say little, but results stay the same."""
    monkeypatch.setattr(collocations, "MOST_SLOT_BITS", 6)
    rows = made_up_rows()
    got = sorted(tuple(r) for r in collocations.mine_collocations(spark.createDataFrame(rows, "text string, lang string"), 5, 8, (500_000, 0)).collect())
    assert got == every_phrase(rows, 5, 8)


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations.mine_collocations(rows).count() == 0
    assert collocations.mine_collocations(rows.limit(0)).count() == 0


def test_high_levels_count_fewer_phrases(spark):
    rows = spark.createDataFrame(made_up_rows(), "text string, lang string").selectExpr("coalesce(lang, 'und') language", "coalesce(text, '') text")
    words = rows.mapInArrow(collocations._count_words, "language string, key long, n long").groupBy("key").agg({"n": "sum"}).toDF("key", "n").filter("n >= 8")
    bounds = {1: collocations._table(words, collocations.F.min)}
    bounds[2] = collocations._table(collocations.count_phrases(rows, bounds, 2, 0, 8), collocations.F.max)
    high, low = (collocations.count_phrases(rows, bounds, 3, level, 1).count() for level in (500_000, 0))
    assert high < low / 2
