"""Token counts, compared with the tokenizers library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from reelstat.llm import queries, token_counts


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(queries.vocabulary_path())
    t.no_padding()
    t.no_truncation()
    return lambda text: len(t.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(token_counts.read_merges(queries.vocabulary_path()))


def test_merging_takes_the_lowest_rank_first():
    a, b, c, ab, bc, aa = range(6)
    merges = {(b, c): (0, bc), (a, b): (1, ab), (a, a): (2, aa)}
    assert token_counts.count_merges([a, b, c], merges) == 1  # bc, after which ab is gone
    assert token_counts.count_merges([a, b, a, b], merges) == 2
    assert token_counts.count_merges([a, a, a], merges) == 1
    assert token_counts.count_merges([c], merges) == token_counts.count_merges([c, a], merges) == 0


def test_counts_match_the_library_on_odd_texts(library, counter):
    rng = random.Random(5)
    signs = " \n\t\r　\x1c\xa0ab'sS1,.é日🙂"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "don't we'll I'M", "x" * 5000]
    for text in texts:
        assert counter.count(text) == library(text), repr(text)


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "x", "ab" * 300_000, "word " * 400_000])
def test_very_long_texts(library, counter, text):
    assert counter.count(text) == library(text)


def test_rows(spark, library):
    texts = [None, "", "walk walk", "walk walk", "ü" * 600]
    rows = [(i if i else None, t, 7, True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, over_limit boolean")
    got = sorted(token_counts.count_tokens(docs, queries.vocabulary_path()).collect(), key=lambda r: r.doc_id or 0)
    for row, text in zip(got, texts, strict=True):
        size = library(text or "")
        assert tuple(row)[1:] == (len((text or "").encode()), size, size > 512)
    assert token_counts.count_tokens(docs.limit(0), queries.vocabulary_path()).count() == 0
