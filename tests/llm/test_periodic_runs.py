"""Periodic runs, compared with a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np

from reelstat.llm import runs


def every_run(words: list) -> set[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // runs.PERIODS + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            size = at - start + period
            stretch = words[start : start + size]
            smaller = any(all(stretch[k] == stretch[k + p] for k in range(size - p)) for p in range(1, period))
            if at > start and size >= runs.PERIODS * period and not smaller:
                found.add((start, size, period))
            at += 1
    return found


def text_with_repeats(rng: random.Random, size: int) -> list[int]:
    words = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(size)]
    for _ in range(rng.randrange(4) if size else 0):
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 4))
        for i in range(start, start + rng.randint(0, size - start)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_brute_force_over_many_texts():
    rng = random.Random(11)
    for _ in range(400):
        texts = [text_with_repeats(rng, rng.choice([0, 1, 5, 40, 90, 250])) for _ in range(rng.randint(1, 5))]
        keys = np.array([7919 * w + 13 for t in texts for w in t], np.uint64)
        got = [tuple(r) for r in runs.find_runs(keys, np.array([len(t) for t in texts])).tolist()]
        want, offset = set(), 0
        for t in texts:
            want |= {(s + offset, size, p) for s, size, p in every_run(t)}
            offset += len(t)
        assert len(got) == len(set(got)) and set(got) == want, texts


def test_a_long_run_far_into_a_long_text():
    rng = random.Random(2)
    words = [rng.randrange(10**9) for _ in range(200_000)]
    for i in range(50_000, 150_000):
        words[i] = words[50_000 + (i - 50_000) % 20_011]
    got = runs.find_runs(np.array(words, np.uint64), np.array([len(words)]))
    assert got.tolist() == [[50_000, 100_000, 20_011]]


def test_report_of_rows(spark):
    texts = [None, "", " \t\n", "go go go go go go now", "a b\na b\ta b  a b end", "a b a b a b", "go go go go go go now", "é" * 5, "x y x y x y x y z z z z z z z"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in runs.collapse_runs(docs).collect()}
    assert [tuple(map(tuple, found[i].runs)) for i in (3, 4, 5, 8)] == [((0, 6, 1),), ((0, 8, 2),), (), ((0, 8, 2), (8, 7, 1))]
    assert [found[i].collapsed for i in range(9)] == ["", "", "", "go now", "a b end", "a b a b a b", "go now", "é" * 5, "x y z"]
    report = {r.doc_id: tuple(r)[1:6] for r in runs.repetition_report(docs).collect()}
    assert report[0] == (0, None, None, None, None)
    assert report[4] == (1, 0, 8, 2, 4000)
    assert report[8] == (2, 8, 7, 1, 7000)
    assert runs.repetition_report(docs.limit(0)).count() == 0
