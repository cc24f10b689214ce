"""Byte-level BPE and packing, compared with the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstat.llm import bpe, packing, queries

ODD = [
    "", " ", "  ", "a", " a", "a  b", "a   b", "a \n b", "a\n  b", "x\n b", "don't we'll I'M", "tab\there", "naïve 日本語 🙂🙂", "　wide　 space", "end ",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "12 345,67", "\x00\x1c \x85 \xa0b", "thndonanea " * 3000, "ééé" * 2000, "!!! ??? ###",
]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(queries.vocabulary_path())
    t.no_padding()
    t.no_truncation()
    return t


def test_encoder_matches_the_library(library, tmp_path):
    known = bpe.read_vocabulary(queries.vocabulary_path())
    plain = bpe.Encoder(known["tokens"], known["special"])
    words = [" b", " here", " thndonanea", " we'll"]
    (tmp_path / "lexicon").write_bytes(bpe.compile_words((w.encode(), library.encode(w).ids) for w in words))
    helped = bpe.Encoder(known["tokens"], known["special"], bpe.Transducer(str(tmp_path / "lexicon")))
    for text in ODD:
        ids = library.encode(text, add_special_tokens=False).ids
        for encoder in (plain, helped):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:40]
            assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" + "\n" * 1_500_000 + "y" + " \t" * 600_000, "　" * 10_001 + "z"])
def test_long_gaps_match_the_library(library, text):
    known = bpe.read_vocabulary(queries.vocabulary_path())
    ids = bpe.Encoder(known["tokens"], known["special"]).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_transducer_finds_its_words_only_and_is_minimal(tmp_path):
    words = {a + b: [len(a), len(b)] * (len(a) % 3) for a in (b"", b"walk", b"talk", b"st\xc3\xa9") for b in (b"ing", b"ed", b"s", b"er", b"ers")}
    (tmp_path / "words").write_bytes(bpe.compile_words(words.items()))
    found = bpe.Transducer(str(tmp_path / "words"))
    for word, ids in words.items():
        assert np.frombuffer(found.find(word), "<u4").tolist() == ids
    assert all(found.find(w) is None for w in (b"", b"walk", b"walkingx", b"x", b"wal"))
    futures = set()
    for word in words:  # as many states as there are different sets of endings
        futures |= {frozenset(w[i:] for w in words if w.startswith(word[:i])) for i in range(len(word) + 1)}
    assert len(found.final) == len(futures)
    (tmp_path / "none").write_bytes(bpe.compile_words([]))
    assert bpe.Transducer(str(tmp_path / "none")).find(b"a") is None


def test_round_trip_over_rows(spark, library):
    texts = [None, *ODD, *ODD]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, queries.vocabulary_path(), lexicon_words=20).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        r = got[i or None]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_and_decode(docs.limit(0), queries.vocabulary_path()).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 4000)])
def test_best_fit_keeps_every_capacity(rule, limits):
    lengths = np.random.default_rng(1).integers(1, 64, 1500)
    sequence, offset = packing.best_fit(lengths, limits, rule=rule)
    for s in np.unique(sequence):
        own = sequence == s
        assert lengths[own].sum() <= limits[0] and own.sum() <= limits[1] and (lengths[own] ** 2).sum() <= limits[2]
        order = np.argsort(offset[own])
        assert (offset[own][order] == np.concatenate([[0], np.cumsum(lengths[own][order])[:-1]])).all()
    if limits == (100, 100, 10_000):
        assert len(np.unique(sequence)) <= lengths.sum() / 100 * 1.02 + 1


@pytest.mark.parametrize("shard", [50_000, 5])
def test_packing_of_rows(spark, library, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_PIECES", shard)
    texts = [None, "", "a b c", "a b c", "word " * 3000, "x " * 1023, "y " * 1022, *["some text here"] * 9]
    docs = spark.createDataFrame([(i // 2 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, queries.vocabulary_path()).toPandas()
    want = []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            size = (len(ids) - start) % 1024 or 1024
            want.append((i // 2, start, size, zlib.crc32(np.array(ids[start : start + size], "<u4").tobytes())))
            start += size
    rows = got.fillna({"doc_id": 0})
    assert sorted(want) == sorted(zip(rows.doc_id.astype(int), rows.start, rows.length, rows.ids_crc32, strict=True))
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 1024
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert packing.pack_documents(docs.limit(0), queries.vocabulary_path()).count() == 0
