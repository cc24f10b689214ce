"""Byte-level BPE encoding and decoding with a minimal acyclic transducer as lexicon.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic automaton
that shares prefixes and suffixes. Each transition carries how many words lie before it, so
that a path adds up to the word's number, which leads to its token ids. The automaton is one
flat file that executors map into memory. Words it lacks are merged exactly, by the
vocabulary's merge ranks.

A text is cut at single spaces that stand before a non-space: no pre-token of the byte-level
scheme crosses such a point, so each piece is encoded once and remembered. Texts with other
runs of white space are encoded whole.

Defined cases: a null text counts as empty and has no ids. Strings of special tokens in a
text become their ids. Decoding replaces byte sequences that are not UTF-8.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import publish_file

# The byte-level scheme's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
# Long stretches of Unicode's White_Space: the split pattern would run out of stack on them.
LONG_GAP_CHARS = 10_000
LONG_GAP = re.compile(r"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,})" % LONG_GAP_CHARS)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters: those bytes that print
    stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict:
    """``{"tokens": [bytes by id], "special": {string: id}}`` of a tokenizers JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    byte = _byte_of_character()
    by_id = {i: t for t, i in stored["model"]["vocab"].items()} | {i: t for t, i in special.items()}
    merged = [stored["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges must be numbered in their order")
    tokens = [by_id[i].encode() if by_id[i] in special else bytes(byte[c] for c in by_id[i]) for i in range(len(by_id))]
    return {"tokens": tokens, "special": special}


# ---------------------------------------------------------------- the transducer


class Transducer:
    """Words with ids, in a memory map written by ``compile_words``."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words, ids = struct.unpack_from("<4q", self.map)
        view, at = memoryview(self.map), 32
        for name, size in (("first", states + 1), ("target", arcs), ("before", arcs), ("final", states), ("start", words + 1), ("ids", ids)):
            setattr(self, name, view[at : at + 4 * size].cast("I"))
            at += 4 * size
        self.labels = at

    def find(self, word: bytes) -> bytes | None:
        """The word's token ids as little-endian 32-bit numbers, or None."""
        state = number = 0
        for i in range(len(word)):
            low, high = self.first[state], self.first[state + 1]
            arc = self.map.find(word[i : i + 1], self.labels + low, self.labels + high) - self.labels
            if arc < low:
                return None
            number += self.before[arc]
            state = self.target[arc]
        if not self.final[state]:
            return None
        return self.ids[self.start[number] : self.start[number + 1]].tobytes()


def compile_words(words: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """A minimal acyclic transducer from distinct words and their ids."""
    known = sorted(words)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((label, target), ...))

    def settle(node: list) -> int:
        """The number of the state with this node's future, shared by all nodes that have it."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[False, []]]
    last = b""
    for word, _ in known:
        same = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        while len(path) > same + 1:
            child = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], child))
        path += [[False, []] for _ in word[same:]]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        child = settle(path.pop())
        path[-1][1].append((last[len(path) - 1], child))
    root = settle(path[0])

    held = [0] * len(states)  # words that start in each state; targets are always settled first
    first, target, before, labels, final = [0], [], [], bytearray(), []
    order = range(len(states) - 1, -1, -1)  # the root was settled last and comes first
    for i, (end, arcs) in enumerate(states):
        held[i] = end + sum(held[t] for _, t in arcs)
    assert root == len(states) - 1
    for i in order:
        end, arcs = states[i]
        passed = int(end)
        for label, t in arcs:
            labels.append(label)
            target.append(len(states) - 1 - t)
            before.append(passed)
            passed += held[t]
        final.append(int(end))
        first.append(len(target))
    start = np.concatenate([[0], np.cumsum([len(ids) for _, ids in known], dtype=np.int64)]) if known else [0]
    ids = [i for _, own in known for i in own]
    head = struct.pack("<4q", len(states), len(target), len(known), len(ids))
    return head + b"".join(np.asarray(part, "<u4").tobytes() for part in (first, target, before, final, start, ids)) + bytes(labels)


# ---------------------------------------------------------------- encoding


class Encoder:
    """Encodes whole texts; keeps what it has encoded, up to a bound."""

    def __init__(self, tokens: list[bytes], special: dict[str, int], lexicon: Transducer | None = None):
        ranks = {t: i for i, t in enumerate(tokens) if i not in special.values()}
        self.merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens=special)
        self.tokens, self.special, self.lexicon = tokens, special, lexicon
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.known: dict[str, bytes | None] = {}

    def _merged(self, text: str) -> bytes:
        # A long gap has white space for a while after some multiple of half its length.
        if len(text) < LONG_GAP_CHARS or not any(text[i : i + 9].isspace() for i in range(0, len(text), LONG_GAP_CHARS // 2)):
            return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()
        first, *others = LONG_GAP.split(text)
        ids = self.merges.encode_ordinary(first)
        for gap, word in zip(others[::2], others[1::2], strict=True):
            # A gap is one pre-token, but its last character belongs to a word that follows.
            end = len(gap) - bool(word)
            ids += self.gaps.encode_ordinary(gap[:end]) + self.merges.encode_ordinary(gap[end:] + word)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, piece: str) -> bytes | None:
        """Ids of a piece that follows a space; None if it cannot be encoded on its own."""
        if not piece or piece[0].isspace():
            return None
        word = " " + piece
        ids = self.lexicon.find(word.encode()) if self.lexicon else None
        if ids is None:
            ids = self._merged(word)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        pieces = text.split(" ")
        known, learn = self.known, self._learn
        out = [known.get(p) or learn(p) for p in pieces[1:]]
        if None in out:
            return self._merged(text)
        return self._merged(pieces[0]) + b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if not self.cut or not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.cut.split(text)
        return b"".join(struct.pack("<I", self.special[p]) if i % 2 else self._plain(p) if p else b"" for i, p in enumerate(parts))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def publish_vocabulary(spark, path: str) -> Broadcast:
    """The vocabulary for ``worker_encoder``; its size is that of the vocabulary file."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def worker_encoder(vocabulary: Broadcast, lexicon: str | None = None) -> Encoder:
    """The worker process's encoder; it stays with the broadcast value for later tasks."""
    known = vocabulary.value
    if "encoder" not in known:
        known["encoder"] = Encoder(known["tokens"], known["special"], Transducer(SparkFiles.get(lexicon)) if lexicon else None)
    return known["encoder"]


def frequent_words(docs: DataFrame, text: str = "text", count: int = 50_000) -> list[str]:
    """Words, between spaces, that each fill at least one ``count``-th of all texts.

    There can be at most ``count`` such words, so the result has a bound at any size.
    """
    size = docs.agg(F.sum(F.length(text) + 1)).first()[0] or 0
    words = docs.select(F.explode(F.split(F.col(text), " ", -1)).alias("word")).filter("word != '' and length(word) <= 64")
    times = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [r.word for r in times.filter(F.col("n") * (F.length("word") + 1) * count >= size).select("word").collect()]


def build_lexicon(spark, words: list[str], vocabulary_path: str) -> str:
    """Compile words, each after a space, into a transducer file on every executor."""
    known = read_vocabulary(vocabulary_path)
    encoder = Encoder(known["tokens"], known["special"])
    usable = [" " + w for w in words if not w[0].isspace() and not any(s in w for s in known["special"])]
    return publish_file(spark, "lexicon", compile_words((w.encode(), np.frombuffer(encoder._merged(w), "<u4").tolist()) for w in usable))


def encode_and_decode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text", lexicon_words: int = 50_000) -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256`` of every text's ids and of the text decoded from them."""
    spark = docs.sparkSession
    vocabulary = publish_vocabulary(spark, vocabulary_path)
    lexicon = build_lexicon(spark, frequent_words(docs, text, lexicon_words), vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary, lexicon)
        decimal = [str(i) for i in range(len(encoder.tokens))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                ids = np.frombuffer(encoder.encode(value.as_py()), "<u4").tolist()
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.select(docs[key]).schema[0].dataType.simpleString()
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", key)
