from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from reelstat.llm import exact_dedup

# Made-up rows: nulls, empty and long texts, repeated rows, and columns named like internals.
ROWS = [
    (1, "a", "x", 1), (2, "a", "y", 2), (3, None, "z", 3), (4, "", None, 4), (5, "b", "x", None), (5, "b", "x", None),
    (None, "b", "w", 1), (None, "c", "w", 1), (None, "c", "w", 1), (6, "long " * 50_000, "x", 1), (7, "long " * 50_000, "x", 1), (8, "A", "x", 1), (9, "a ", "x", 1),
]
SCHEMA = "doc_id long, text string, digest string, n int"


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    return {t: (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}


@pytest.mark.parametrize("least", [1000, 1])
def test_groups_match_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(exact_dedup, "LEAST_HOT_ROWS", least)  # 1: nearly every repeated text is salted
    got = exact_dedup.copy_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    want = expected(ROWS)
    sha = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in want.items()}
    assert len(got) == len(ROWS)
    assert all((r.keep_id, r.group_size) == sha[r.text_sha256] for r in got)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(want)
    assert all(r.doc_id == r.keep_id for r in kept)


@pytest.mark.parametrize("least", [1000, 1])
def test_kept_rows_have_all_their_columns(spark, monkeypatch, least):
    monkeypatch.setattr(exact_dedup, "LEAST_HOT_ROWS", least)
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = exact_dedup.drop_copies(df)
    assert got.columns == df.columns
    rows = [tuple(r) for r in got.collect()]
    assert all(r in ROWS for r in rows)
    assert {r[1] or "": r[0] for r in rows} == {t: k for t, (k, _) in expected(ROWS).items()}
    assert len(rows) == len(expected(ROWS))


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(df).count() == 0
    assert exact_dedup.drop_copies(df).count() == 0
