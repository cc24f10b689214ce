"""Token counts by heap-driven byte-pair merging, without making any token ids.

A pre-token starts as a linked list of its bytes. A heap holds the neighbouring pairs that
have a merge; the pair with the lowest rank, and of equal ones the first, is merged again and
again, and each merge puts at most two new pairs on the heap. The number of tokens is the
number of bytes minus the number of merges.

A pre-token never reaches from a visible character into white space. Texts are therefore
counted in pieces of white space and the word after it, and each worker remembers the counts
of pieces it has seen, up to a bound.

Defined cases: a null or empty text has no tokens. A special token's string inside a text is
one token. Repeated rows each get their count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 200
SLICE_CHARS = 1 << 20
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode's White_Space, as a character class
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORD_END = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")


def read_merges(path: str) -> dict:
    """``symbols`` (number of each byte's character), ``merges`` (pair to rank and result) and
    ``special`` strings of a byte-level tokenizers JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    split = stored["pre_tokenizer"]
    if stored["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError(f"{path} does not split texts in the plain byte-level way")
    vocab = stored["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(stored["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
    return {"symbols": {s: i for s, i in vocab.items() if len(s) == 1}, "merges": merges, "special": [t["content"] for t in stored["added_tokens"]]}


def count_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many merges a pre-token undergoes; ``symbols`` is used up."""
    size = len(symbols)
    following, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # Rank and place in one number: the lowest rank comes first, then the first place.
    heap = [merges[pair][0] * size + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    done = 0
    while heap:
        rank, at = divmod(heappop(heap), size)
        right = following[at]
        if right >= size:
            continue
        found = merges.get((symbols[at], symbols[right]))
        if not found or found[0] != rank:
            continue  # one of the two has been merged since
        done += 1
        symbols[at], symbols[right] = found[1], -1
        right = following[at] = following[right]
        if right < size:
            before[right] = at
            found = merges.get((symbols[at], symbols[right]))
            if found:
                heappush(heap, found[0] * size + at)
        left = before[at]
        if left >= 0:
            found = merges.get((symbols[left], symbols[at]))
            if found:
                heappush(heap, found[0] * size + left)
    return done


class TokenCounter(dict):
    """Counts whole texts; as a mapping, the counts of the pieces seen lately."""

    def __init__(self, known: dict):
        self.symbols, self.merges = known["symbols"], known["merges"]
        self.splitter = ByteLevel(add_prefix_space=False)
        self.special = re.compile("|".join(map(re.escape, sorted(known["special"], key=len, reverse=True)))) if known["special"] else None

    def __missing__(self, piece: str) -> int:
        count = 0
        for token, _ in self.splitter.pre_tokenize_str(piece):
            count += len(token) - count_merges([self.symbols[c] for c in token], self.merges)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def _plain(self, text: str) -> int:
        count = at = 0
        while at < len(text):
            edge = WORD_END.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
            end = edge.start() if edge else len(text)
            count += sum(map(self.__getitem__, PIECE.findall(text, at, end)))
            at = end
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.special or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


def token_count(text: Column, vocabulary_path: str, spark) -> Column:
    """Number of tokens of each whole text under a byte-level tokenizers JSON file."""
    shared = spark.sparkContext.broadcast(read_merges(vocabulary_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        if "counter" not in known:  # stays with the worker for later tasks
            known["counter"] = TokenCounter(known)
        counter = known["counter"]
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit`` of every row."""
    own = F.coalesce(docs[text], F.lit(""))
    counted = docs.select(docs[key].alias(key), F.octet_length(own).cast("long").alias("n_bytes"), token_count(own, vocabulary_path, docs.sparkSession).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
