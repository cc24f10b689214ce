"""Levels of a time series: stretches of a steady value, found where splitting pays.

A series is divided into consecutive levels so that the squared deviations from each level's
mean, plus a price for every level, are smallest. The best division of every tail of the
series follows from those of shorter tails. Running sums give the cost of any stretch at once,
and a next start is given up for good once a later one is at least as good without the
price of a level, as it then never wins again.

Ties go to fewer levels, then to earlier starts.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Series are divided inside Python workers; ship this module by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def noise_price(values: np.ndarray, factor: float = 3.0) -> float:
    """``factor * v * ln(n)``, where ``v`` is half the mean squared step between neighbours."""
    if len(values) < 2:
        return 0.0
    return factor * float(np.mean(np.diff(values) ** 2)) / 2 * float(np.log(len(values)))


def find_levels(values: np.ndarray, price: float) -> list[int]:
    """First positions of the levels in the cheapest division."""
    size = len(values)
    own = np.asarray(values, float) - np.mean(values)  # small numbers keep the sums exact enough
    sums, squares = np.concatenate([[0.0], np.cumsum(own)]), np.concatenate([[0.0], np.cumsum(own**2)])
    same = 1e-12 * max(float(squares[-1]), price)
    best, levels, following = np.zeros(size + 1), np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    starts = np.array([size])  # possible starts of the next level, nearest first
    for at in range(size - 1, -1, -1):
        length = starts - at
        rest = np.maximum(squares[starts] - squares[at] - (sums[starts] - sums[at]) ** 2 / length, 0.0) + best[starts]
        good = np.flatnonzero(rest <= rest.min() + same)
        chosen = good[np.lexsort((starts[good], levels[starts[good]]))[0]]
        best[at] = rest[chosen] + price
        levels[at], following[at] = levels[starts[chosen]] + 1, starts[chosen]
        starts = np.concatenate([[at], starts[rest <= best[at] + same]])
    found, at = [], 0
    while at < size:
        found.append(at)
        at = int(following[at])
    return found


def label_levels(series: DataFrame, keys: Sequence[str], order: str, value: str, factor: float = 3.0) -> DataFrame:
    """``series`` with ``level``, numbered from 1 per ``keys`` in ``order``.

    A series is divided in one task, so ``series`` should hold means per interval, not single
    measurements: its length then grows with the time covered.
    """

    def label(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        values = rows[value].to_numpy(float)
        starts = np.zeros(len(rows), np.int32)
        starts[find_levels(values, noise_price(values, factor))] = 1
        return rows.assign(level=np.cumsum(starts).astype("int32"))

    return series.groupBy(*keys).applyInPandas(label, series.select("*", F.lit(1).alias("level")).schema)
