"""String helpers for multi-valued attributes stored as delimited text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts that carry no tag: empty strings and the analytic placeholder for a missing list.
DEFAULT_EXCLUDED_PARTS = ("", "Unknown")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_parts(c: str | Column, sep: str = "/") -> Column:
    """Split on a literal separator, keeping empty parts; null gives null."""
    return F.split(_col(c), re.escape(sep), -1)


def tag_parts(c: str | Column, sep: str = "/", exclude: Iterable[str] = DEFAULT_EXCLUDED_PARTS) -> Column:
    """Parts of a delimited list, trimmed of U+0020 spaces, without excluded values.

    Repeats are kept, so a tag listed twice by one row appears twice. Parts are compared
    by exact code points after the trim.
    """
    excluded = list(exclude)
    trimmed = F.transform(split_parts(c, sep), lambda x: F.trim(x))
    return F.filter(trimmed, lambda x: ~x.isin(excluded))


def tag_multiplicities(parts: Column) -> Column:
    """Distinct elements of ``parts`` with how often each occurs, as ``struct(tag, m)``."""
    return F.transform(
        F.array_distinct(parts),
        lambda t: F.struct(t.alias("tag"), F.size(F.filter(parts, lambda x: x == t)).alias("m")),
    )


def unordered_pairs(sorted_distinct: Column) -> Column:
    """All pairs ``struct(a, b)`` with ``a`` before ``b`` in an already sorted, distinct array."""
    n = F.size(sorted_distinct)
    return F.flatten(
        F.transform(
            sorted_distinct,
            lambda x, i: F.transform(
                F.slice(sorted_distinct, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
