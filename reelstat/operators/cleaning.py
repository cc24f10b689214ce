"""Declarative cleaning of raw catalog rows.

A :class:`CleaningSpec` lists, in order, the steps a cleaning recipe takes: require raw
values, fill placeholders, parse text into numbers, default parsed nulls, check ranges and
keep one row per key. :func:`classify` applies every step except the dedupe and names the
first rule a row breaks, so the same rules drive the cleaned table, its quarantine and the
streaming and incremental variants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.parsing import parse_real, parse_whole

REASON = "reject_reason"


@dataclass(frozen=True)
class CleaningSpec:
    """Steps of a cleaning recipe, applied in field order.

    required: columns that must be non-null in the raw row; blank text counts as present.
    defaults: placeholder text for null values of text columns; blanks stay.
    whole_numbers: column -> Spark type for text parsed as a whole number (fraction dropped).
    reals: columns parsed as doubles, keeping the fraction.
    zero_if_null: parsed columns whose null becomes 0.
    parsed_required: parsed columns that must parse; each has its own reject reason.
    ranges: column -> inclusive (low, high); null fails.
    key / order_by: keep, per key, the valid row with the smallest ``order_by``.
    output: columns returned, in order.
    """

    required: Sequence[str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    whole_numbers: Mapping[str, str] = field(default_factory=dict)
    reals: Sequence[str] = ()
    zero_if_null: Sequence[str] = ()
    parsed_required: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    range_reasons: Mapping[str, str] = field(default_factory=dict)
    missing_reason: str = "missing_field"
    duplicate_reason: str = "duplicate"
    key: str = "movie_id"
    order_by: str = "src_row"
    output: Sequence[str] = ()


def typed(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Fill placeholders, parse numbers and default parsed nulls; no rows are removed."""
    changes: dict[str, Column] = {}
    for name, text in spec.defaults.items():
        changes[name] = F.coalesce(F.col(name), F.lit(text))
    for name, data_type in spec.whole_numbers.items():
        changes[name] = parse_whole(name, data_type)
    for name in spec.reals:
        changes[name] = parse_real(name)
    df = df.withColumns(changes) if changes else df
    zeros = {name: F.coalesce(F.col(name), F.lit(0).cast(df.schema[name].dataType)) for name in spec.zero_if_null}
    return df.withColumns(zeros) if zeros else df


def _reasons(raw_nulls: Column | None, spec: CleaningSpec) -> list[tuple[str, Column]]:
    checks: list[tuple[str, Column]] = []
    if raw_nulls is not None:
        checks.append((spec.missing_reason, raw_nulls))
    for name, reason in spec.parsed_required.items():
        checks.append((reason, F.col(name).isNull()))
    for name, (low, high) in spec.ranges.items():
        reason = spec.range_reasons.get(name, f"{name}_out_of_range")
        checks.append((reason, ~F.coalesce(F.col(name).between(low, high), F.lit(False))))
    return checks


def classify(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Typed rows with ``reject_reason``: the first rule broken, or null for a valid row.

    Raw required values are tested before parsing, so an unparsable required value is
    reported by its own parse rule, not as missing.
    """
    raw_nulls = None
    for name in spec.required:
        test = F.col(name).isNull()
        raw_nulls = test if raw_nulls is None else (raw_nulls | test)
    flagged = df.withColumn("_raw_missing", raw_nulls if raw_nulls is not None else F.lit(False))
    flagged = typed(flagged, spec)
    checks = _reasons(F.col("_raw_missing"), spec)
    reason: Column = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return flagged.withColumn(REASON, reason).drop("_raw_missing")


def keep_first(df: DataFrame, key: str, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order_by``.

    Implemented as an aggregate of ``min(struct(order_by, ...))`` rather than a window, so
    the partial aggregate collapses repeated keys on the map side before the shuffle and a
    key holding a large share of the rows never lands whole in one task.
    """
    rest = [c for c in (columns or df.columns) if c not in (key, order_by)]
    winner = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_w")
    out = df.groupBy(key).agg(winner)
    return out.select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in [order_by, *rest]])


def clean(df: DataFrame, spec: CleaningSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a cleaning recipe: valid, typed rows, one per key, in ``spec.output`` order.

    ``columns`` keeps only those output columns. They are selected *before* the dedupe, whose
    ``min(struct(...))`` would otherwise carry every column through the shuffle (Catalyst
    cannot prune fields of an aggregate buffer); validity does not depend on the dropped
    columns, so the kept rows are the same.
    """
    valid = classify(df, spec).filter(F.col(REASON).isNull()).drop(REASON)
    out = list(columns) if columns else list(spec.output or [c for c in valid.columns if c != spec.order_by])
    needed = [spec.key, spec.order_by, *[c for c in out if c not in (spec.key, spec.order_by)]]
    kept = keep_first(valid.select(*needed), spec.key, spec.order_by)
    return kept.select(*out)


def quarantine(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Every raw row the recipe rejects, with the first reason, including later duplicates.

    Together with :func:`clean` this accounts for every input row exactly once. The first
    valid row per key comes from a (key, min order) aggregate joined back on the key; the
    join side has one row per key, so adaptive execution can split a hot key on the other.
    """
    flagged = classify(df, spec).select(spec.order_by, spec.key, REASON)
    invalid = flagged.filter(F.col(REASON).isNotNull())
    valid = flagged.filter(F.col(REASON).isNull()).drop(REASON)
    first = valid.groupBy(spec.key).agg(F.min(spec.order_by).alias("_first"))
    duplicates = (
        valid.join(first, spec.key)
        .filter(F.col(spec.order_by) > F.col("_first"))
        .select(spec.order_by, spec.key, F.lit(spec.duplicate_reason).alias(REASON))
    )
    return invalid.unionByName(duplicates).withColumnRenamed(REASON, "reason")


# ---------------------------------------------------------------- single steps
# The steps of a recipe, usable on their own with ``df.transform``.


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null (or NaN); blank text counts as present."""
    return df.dropna(subset=list(columns))


def fill(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls of text columns with placeholders; blanks stay."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(text)) for name, text in defaults.items()})


def coerce(
    df: DataFrame,
    whole_numbers: Mapping[str, str] | None = None,
    reals: Sequence[str] = (),
    zero_if_null: Sequence[str] = (),
) -> DataFrame:
    """Parse text columns into numbers leniently (bad text becomes null), then default the
    ``zero_if_null`` columns to 0."""
    spec = CleaningSpec(required=(), whole_numbers=whole_numbers or {}, reals=reals, zero_if_null=zero_if_null)
    return typed(df, spec)


def within(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows whose values lie in the inclusive ranges; null fails."""
    cond = F.lit(True)
    for name, (low, high) in ranges.items():
        cond = cond & F.coalesce(F.col(name).between(low, high), F.lit(False))
    return df.filter(cond)


def min_support(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows with ``column >= n`` (for example a minimum vote count)."""
    return df.filter(F.col(column) >= n)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` when given, else any one."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    if len(keys) == 1:
        return keep_first(df, keys[0], order_by).select(*df.columns)
    packed = df.withColumn("_key", F.struct(*keys))
    return keep_first(packed, "_key", order_by).select(*df.columns)
