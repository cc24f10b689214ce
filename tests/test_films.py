"""Similar movies and merged films, compared with searches over all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from reelstat.operators import near_titles, similarity
from reelstat.operators.components import component_labels
from reelstat.plans import films


def similar_by_all_pairs(movies: list[tuple], k: int) -> set[tuple]:
    """``(id, rank, similar id, similarity)`` from ``(id, score, votes, tags)``."""
    out = set()
    for own, _, _, tags in movies:
        ranked = []
        for other, score, votes, theirs in movies:
            shared = len(set(tags) & set(theirs))
            if other != own and votes >= 1000 and shared:
                ranked.append((-shared / len(set(tags) | set(theirs)), -score, -votes, other))
        out |= {(own, i, r[3], -r[0]) for i, r in enumerate(sorted(ranked)[:k], 1)}
    return out


@pytest.mark.parametrize("most_tags", [10, 3])
def test_most_similar_matches_all_pairs(spark, monkeypatch, most_tags):
    monkeypatch.setattr(similarity, "MOST_TAGS", most_tags)
    rng = random.Random(3)
    tags = ["g/drama"] * 6 + [f"g/{i}" for i in range(6)] + [f"d/{i}" for i in range(25)]
    movies = [(i, rng.randrange(4) / 2, rng.choice([5, 1000, 2000]), sorted({rng.choice(tags) for _ in range(rng.randrange(7))})) for i in range(250)]
    table = spark.createDataFrame(movies, "movie_id long, score double, votes long, tags array<string>")
    found = similarity.most_similar(table, table.filter("votes >= 1000"), "movie_id", [("score", True), ("votes", True)], 5)
    assert {tuple(r) for r in found.collect()} == similar_by_all_pairs(movies, 5)


def test_similar_movies_of_the_catalog(spark, sf):
    columns = ["movie_id", "rating_score", "rating_count", *films.TAG_COLUMNS]
    tagged = films.analytic_catalog(spark, sf, columns).select("movie_id", "rating_score", "rating_count", films.movie_tags())
    got = films.similar_movies(spark, sf)
    assert got.columns == ["movie_id", "similar_rank", "similar_movie_id", "similar_title", "similarity"]
    assert {(r[0], r[1], r[2], r[4]) for r in got.collect()} == similar_by_all_pairs([tuple(r) for r in tagged.collect()], 5)


def one_apart(a: str, b: str) -> bool:
    if a == b:
        return True
    if len(a) == len(b):
        differ = [x + y for x, y in zip(a, b, strict=True) if x != y]
        return len(differ) == 1 and not any(c in "0123456789" for c in differ[0])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short and long[i] not in "0123456789" for i in range(len(long)))


def groups_by_all_pairs(records: list[tuple], match) -> dict:
    group = {r[0]: r[0] for r in records}
    for a, b in itertools.combinations(records, 2):
        if match(a, b) and group[a[0]] != group[b[0]]:
            low, high = sorted((group[a[0]], group[b[0]]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_texts_match_all_pairs(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab1é") for _ in range(rng.randrange(6))) for _ in range(150)] + ["  ", None, " ab ", "🙂a", "🙂b", "x" * 300, "x" * 299 + "y"]
    records = [(i, rng.randrange(3), t) for i, t in enumerate(texts)]
    links = near_titles.near_text_links(spark.createDataFrame(records, "id long, year int, text string"), "id", "text", ["year"])
    found = {r.node: r.component for r in component_labels(links).collect()}
    trimmed = [(i, year, (t or "").strip(" ")) for i, year, t in records]
    want = groups_by_all_pairs(trimmed, lambda a, b: a[1] == b[1] and a[2] and b[2] and one_apart(a[2], b[2]))
    assert {i: found.get(i, i) for i, _, _ in records} == want


def test_film_merge_keeps_every_movie_once(spark, sf, tmp_path):
    merged = films.catalog_film_merge(spark, sf, str(tmp_path / "out")).collect()
    movies = films.analytic_catalog(spark, sf).collect()
    parts = lambda m: {p.strip(" ") for p in m.directors.split("/")} - {"", "Unknown"}
    by_year: dict = {}
    for m in movies:
        by_year.setdefault(m.year, []).append((m.movie_id, parts(m), (m.title.strip(" "), (m.original_title or "").strip(" "))))
    close = lambda a, b: a[1] & b[1] and any(x and y and one_apart(x, y) for x, y in zip(a[2], b[2], strict=True))
    want = {}
    for same in by_year.values():
        want |= groups_by_all_pairs(same, close)
    assert {i: f.film_id for f in merged for i in f.movie_ids} == want
    assert sum(len(f.movie_ids) for f in merged) == len(movies)
    votes = {m.movie_id: (m.rating_count, -m.movie_id, m.title) for m in movies}
    assert all(max(votes[i] for i in f.movie_ids)[::2] == (f.rating_count, f.title) and f.movie_ids == sorted(f.movie_ids) for f in merged)
    assert spark.read.parquet(str(tmp_path / "out" / "film_ids")).count() == len(movies)
