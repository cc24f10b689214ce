"""Columns that determine others, by refining partitions of the rows.

A set of columns divides the rows into groups of equal values. The largest part of each group
with one dependent value shows how many rows agree with the dependency.

Rows are dealt out once per column, by its value. All groups of a set with that column then lie
in one place, where they are counted for every dependent column. Values that a large share of
the rows have are not dealt out. Groups that consist of such common values only are few, and
their counts are added up from everywhere.

Values are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import write_once

COMMON_SHARE = 50  # a value is common if more than one row in so many has it
GROUP_ROWS = 200_000
PARTS = "id int, group array<bigint>, rows bigint, largest bigint, violating bigint"


def _bits(flags: Sequence[Column]) -> Column:
    """The numbers of the true flags, as bits."""
    return sum((F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)), F.lit(0))


def _numbered(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number the pairs of group and value from 0."""
    return np.unique(groups * (values.max() + 1) + values, return_inverse=True)[1]


def _group_counts(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each group, and the most of them with one value."""
    span = values.max() + 1
    pairs, n = np.unique(groups * span + values, return_counts=True)
    starts = np.flatnonzero(np.diff(pairs // span, prepend=-1))
    return np.add.reduceat(n, starts), np.maximum.reduceat(n, starts)


def _count_dealt(width: int, ids: dict[tuple[tuple[int, ...], int], int]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Counts of the rows that were dealt out by one column: whole groups are summed up, and of groups
    of common values the largest part with one value of that column is returned."""
    sets = list(dict.fromkeys(chosen for chosen, _ in ids))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        place = key[0].as_py()
        values = [table[f"v{i}"].to_numpy() for i in range(width)]
        codes = [np.unique(v, return_inverse=True)[1] for v in values]
        known, common = table["known"].to_numpy(), table["common"].to_numpy()
        found = []
        for chosen in sets:
            mask = sum(1 << c for c in chosen)
            if place in chosen:  # dealt out by several columns, a group counts at the first
                earlier = sum(1 << c for c in chosen if c < place)
                at = np.flatnonzero((known & mask == mask) & (common & earlier == earlier))
            else:
                at = np.flatnonzero(common & mask == mask)
            if not len(at):
                continue
            groups = np.zeros(len(at), np.int64)
            for c in chosen:
                groups = _numbered(groups, codes[c][at])
            if place in chosen:
                for d in set(range(width)) - set(chosen):
                    rows, largest = _group_counts(groups, codes[d][at])
                    found.append((ids[chosen, d], None, int(rows[rows > 1].sum()), 0, int((rows - largest).sum())))
            else:
                first = at[np.unique(groups, return_index=True)[1]]
                names = np.stack([values[c][first] for c in chosen], 1).tolist()
                _, largest = _group_counts(groups, codes[place][at])
                found += [(ids[chosen, place], name, 0, n, 0) for name, n in zip(names, largest.tolist())]
        kinds = [pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
        names = ["id", "group", "rows", "largest", "violating"]
        return pa.table([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)], names)

    return count


def dependencies(table: DataFrame, columns: Sequence[str], most: int = 2) -> DataFrame:
    """``determinant, dependent, repeated_rows, violating_rows, violating_share`` for every set of up to
    ``most`` columns and every other column.

    Rows with a null in the determinant are left out; as a dependent value, null is a value.
    """
    places = range(len(columns))
    sets = [(chosen, d) for size in range(1, most + 1) for chosen in combinations(places, size) for d in places if d not in chosen]
    ids = {s: i for i, s in enumerate(sets)}
    names = [f"v{i}" for i in places]

    hashes = [F.xxhash64(F.col(c).isNull(), F.col(c)).alias(v) for c, v in zip(columns, names)]
    hashed = write_once(table.select(*hashes, _bits([F.col(c).isNotNull() for c in columns]).alias("known")), "column-values")
    total = hashed.count()
    has = lambda bits, i: F.col(bits).bitwiseAND(F.lit(1 << i)) != 0
    cells = hashed.select("known", F.posexplode(F.array(*names)).alias("column", "value")).filter("known & shiftleft(1, column) != 0")
    often = cells.groupBy("column", "value").count().filter(F.col("count") > max(1, total // COMMON_SHARE)).collect()
    common = [[r["value"] for r in often if r["column"] == i] for i in places]
    rows = hashed.withColumn("common", _bits([has("known", i) & F.col(v).isin(common[i]) for i, v in enumerate(names)]))

    dealt = rows.withColumn("column", F.explode(F.array(*[F.when(has("known", i) & ~has("common", i), i) for i in places]))).filter("column is not null")
    bucket = F.pmod(F.get(F.array(*names), F.col("column")), F.lit(total // GROUP_ROWS + 1)).alias("bucket")
    counted = dealt.groupBy("column", bucket).applyInArrow(_count_dealt(len(columns), ids), PARTS)

    # Rows with the same common values and nulls are one row here; other values are left open.
    shown = [F.when(has("common", i) | ~has("known", i), F.col(v)).alias(v) for i, v in enumerate(names)]
    alike = rows.filter("common != 0").select("common", *shown).groupBy("common", *names).agg(F.count(F.lit(1)).alias("n"))
    listed = table.sparkSession.createDataFrame(
        [(i, list(chosen), sum(1 << c for c in chosen), d, "+".join(columns[c] for c in chosen), columns[d]) for (chosen, d), i in ids.items()],
        "id int, chosen array<int>, mask int, place int, determinant string, dependent string",
    )
    each = alike.select("common", "n", F.array(*names).alias("values")).join(F.broadcast(listed), F.expr("common & mask = mask"))
    group = F.transform("chosen", lambda c: F.get("values", c)).alias("group")
    parts = each.groupBy("id", group, F.get("values", F.col("place")).alias("value")).agg(F.sum("n").alias("n"))
    largest = F.when(F.col("value").isNull(), 1).otherwise(F.col("n")).cast("bigint")
    open_parts = parts.select("id", "group", F.col("n").alias("rows"), largest.alias("largest"), F.lit(0).cast("bigint").alias("violating"))

    merged = counted.unionByName(open_parts).groupBy("id", "group").agg(F.sum("rows").alias("rows"), F.max("largest").alias("largest"), F.sum("violating").alias("violating"))
    wrong = F.when(F.col("group").isNull(), F.col("violating")).otherwise(F.col("rows") - F.col("largest"))
    found = merged.filter("rows > 1").groupBy("id").agg(F.sum("rows").alias("repeated_rows"), F.sum(wrong).alias("violating_rows"))
    counts = listed.join(found, "id", "left").na.fill(0, ["repeated_rows", "violating_rows"])
    return counts.select("determinant", "dependent", "repeated_rows", "violating_rows", F.try_divide("violating_rows", "repeated_rows").alias("violating_share"))
