"""Words of many texts at once, as 64-bit hashes with their places.

A word's hash is a polynomial over its bytes, taken from running sums over the whole block,
so no Python object is made per word. Equal words have equal hashes; two given different
words share one with a chance of about 1 in 2^64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20


class Words(NamedTuple):
    keys: np.ndarray  # hash of each word
    starts: np.ndarray  # first byte of each word in the joined texts
    ends: np.ndarray
    sizes: np.ndarray  # number of words of each text
    follows: np.ndarray  # whether a word stands in the same piece as the one before it
    joined: bytes


def _powers(base: int, size: int) -> np.ndarray:
    """``base ** 0, 1, ...`` modulo 2^64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Splitter:
    """Finds words between single-byte separators. ``breaks`` also end a piece; a line break
    stands between texts and must be in one of the two. Make it inside a task: its tables are large."""

    def __init__(self, separators: bytes, breaks: bytes = b"", lower: bool = False):
        self.kind = np.zeros(256, np.uint8)
        self.kind[list(separators)] = 1
        self.kind[list(breaks)] = 2
        own = np.arange(256)
        if lower:
            own[ord("A") : ord("Z") + 1] += 32
        self.values = VALUES[own]
        self.gap = re.compile(b"[" + re.escape(separators + breaks) + b"]")
        self._reach(SLICE_BYTES)

    def _reach(self, size: int) -> None:
        """Tables for slices of up to ``size`` bytes."""
        self.up, self.down = _powers(STEP, size + 1), _powers(pow(STEP, -1, 2**64), size + 1)

    def split(self, texts: list[bytes]) -> Words:
        joined = b"\n".join(texts)
        found, at, breaks = [], 0, 0
        while at < len(joined):  # some bytes at a time, up to a separator, so that working arrays stay small
            gap = self.gap.search(joined, at + SLICE_BYTES)
            end = gap.start() if gap else len(joined)
            *part, passed = self._slice(np.frombuffer(joined, np.uint8, end - at, at), at)
            found.append((*part, breaks + passed[part[1] - at]))
            at, breaks = end, breaks + int(passed[-1])
        empty = np.empty(0, np.int64)
        keys, starts, ends, passed = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (empty.astype(np.uint64), empty, empty, empty)
        edges = np.cumsum([0, *[len(t) + 1 for t in texts]])
        sizes = np.diff(np.searchsorted(starts, edges))
        return Words(keys, starts, ends, sizes, np.diff(passed, prepend=-1) == 0, joined)

    def _slice(self, data: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        kind = self.kind[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(data) > len(self.up):
            self._reach(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], dtype=np.uint64, out=sums[1:])
        keys = (sums[ends] - sums[starts]) * self.down[starts]
        return keys, starts + at, ends + at, np.cumsum(kind == 2)


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or i == len(texts):
            yield start, i
            start, held = i, 0


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two sequences' hashes, order included."""
    mixed = first * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed = (mixed + second) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(29))
