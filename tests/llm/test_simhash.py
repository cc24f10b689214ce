from __future__ import annotations

import numpy as np
import pytest
import xxhash

from reelstat.llm import simhash


def slow_fingerprint(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(points, distance):
    labels = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i in range(len(points)):
            for j in range(i):
                if (int(points[i]) ^ int(points[j])).bit_count() <= distance and labels[i] != labels[j]:
                    labels[i] = labels[j] = min(labels[i], labels[j])
                    changed = True
    return labels


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "A b\tC d\x0be　f É é", "x y " * 9000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def near_points(count, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**63, count // 4, dtype=np.uint64)
    points = rng.choice(centres, count)
    for _ in range(3):
        points = points ^ (np.uint64(1) << rng.integers(0, 64, count, dtype=np.uint64))
    return np.unique(points)


def test_tree_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    points = near_points(300)
    assert simhash.linked_classes(points, 4).tolist() == slow_classes(points, 4)
    dense = np.arange(2000, dtype=np.uint64)
    assert set(simhash.linked_classes(dense, 1)) == {0}


@pytest.mark.parametrize("shard_rows", [50_000, 6])
def test_links_connect_all_near_fingerprints(spark, shard_rows):
    points = near_points(200)
    rows = [(int(p.astype(np.int64)), i) for i, p in enumerate(points)]
    links = simhash.near_links(spark.createDataFrame(rows, "print long, id long"), 4, shard_rows).collect()
    labels = np.arange(len(points))
    if links:
        labels = simhash._merge(labels, np.array([r.left for r in links]), np.array([r.right for r in links]))
    assert labels.tolist() == slow_classes(points, 4)


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base, "p"), (3, base + " end", "q"), (5, "something else entirely is here", None), (7, None, None), (8, "", None), (None, base, None), (5, "something else entirely is here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(9, 3), (3, 3), (5, 5), (7, 7), (8, 7), (None, 3)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 5, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trees_compare_far_fewer_pairs_than_brute_force(monkeypatch):
    points = np.random.default_rng(1).integers(0, 2**51, 2000, dtype=np.uint64)
    compared = []
    monkeypatch.setattr(simhash.np, "bitwise_count", lambda x, count=np.bitwise_count: compared.append(x.size) or count(x))
    assert simhash.linked_classes(points, 4).tolist() == list(range(2000))
    assert sum(compared) < 0.5 * 2000**2
