"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalise(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row, digits: int):
    def key(v):
        if isinstance(v, float):
            return ("f", round(v, digits))
        if isinstance(v, tuple):
            return ("t", tuple(key(x) for x in v))
        return (type(v).__name__, v)

    return repr(tuple(key(v) for v in row))


def same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, reference_rows, digits: int = 6, rel: float = 1e-9) -> None:
    got = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=lambda r: sort_key(r, digits))
    want = sorted((tuple(normalise(v) for v in r) for r in reference_rows), key=lambda r: sort_key(r, digits))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert same(g, w, rel), f"row differs:\n  got  {g}\n  want {w}"
