"""Quality rules: hard limits, then robust multivariate outliers per language and source.

Each text's statistics become a vector: its mean word length and its shares of symbols, of
repeated lines and of repeated words, on logarithmic scales. Per language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the most compact
three quarters of the vectors: from several starts, it repeatedly keeps the vectors of
smallest Mahalanobis distance and estimates anew from them, and the start with the smallest
determinant wins. A text far from its group's
centre by that distance is rejected.

Only built-in expressions are used. Group estimates are tables of one row per group.

Defined cases: null text has no words and fails the base rules. Null languages and sources
are groups like any other. Sources with fewer than ``LEAST_GROUP`` texts are judged
together within their language; a language with fewer than that rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import top_k_per_group
from reelstat.session import write_once

WINDOW = 8
LEAST_GROUP = 60
CORE = 0.75
STARTS = 4
START_VECTORS = 12
TRIAL_ROUNDS = 2
ROUNDS = 3
# Chi-square of four degrees of freedom: its median, and the value that 1 in 10,000 exceeds.
MEDIAN, CUT = 3.357, 23.51
# Least standard deviation of each coordinate, so that a statistic that is nearly always
# zero does not make every other value an outlier. For the shares, what a short clean text
# holds by chance just reaches the cut: in 20 words (110 characters) three symbols or one
# repeated line, and in 60 words a sentence of 13 said twice.
SENTENCES = 100  # words added before the share of repeated words is taken
BY_CHANCE = (100 * 3 / 110, 100 * 1 / 20, 100 * 26 / (60 + SENTENCES))
FLOORS = (0.05, *(math.log1p(share) / math.sqrt(CUT) for share in BY_CHANCE))
SIZE = len(FLOORS)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the same text."""
    count = F.size(words) - (WINDOW - 1)

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twin = lambda x, at: F.coalesce(F.get(s, at)["h"] == x["h"], F.lit(False))
            found = F.filter(s, lambda x, k: F.when(k > 0, twin(x, k - 1)).otherwise(F.lit(False)) | twin(x, k + 1))
            return F.sort_array(F.transform(found, lambda x: x["i"]))

        step = lambda q: F.transform(q, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(q, k + 1) - x, F.lit(WINDOW))))
        return bind(bind(pairs, places), lambda q: F.aggregate(step(q), F.lit(0), lambda a, x: a + x))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    seen = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(count > 1, bind(bind(hashes, windows), seen)).otherwise(F.lit(0))


def text_statistics(text: Column) -> Column:
    """``struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of a whole text."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    facts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    return bind(F.filter(F.split(body, r"[\x20\x09-\x0D]+", -1), lambda x: x != ""), facts)


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    # Fifty words of usual length are added, so that short texts do not stray for being short;
    # likewise a hundred without repetition, as one sentence said twice is much of a short text.
    return [
        F.log((F.col("word_chars") + 275) / (words + 50)),
        F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.log1p(100 * F.col("n_dup_lines") / words),
        F.log1p(100 * F.col("n_repeat_words") / (words + SENTENCES)),
    ]


def _root(cov: list[list[Column]]) -> dict[str, Column]:
    """Columns ``l_ij`` of the covariance's Cholesky factor, each built from columns before it."""
    out: dict[str, Column] = {}
    for i in range(SIZE):
        for j in range(i + 1):
            left = cov[i][j]
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out[f"l{i}{j}"] = F.sqrt(F.greatest(left, F.lit(1e-9))) if i == j else left / F.col(f"l{j}{j}")
    return out


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d`` to their group's centre."""
    near = rows.join(estimates, "cell")
    total = F.lit(0.0)
    for i in range(SIZE):
        left = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            left = left - F.col(f"l{i}{k}") * F.col(f"y{k}")
        near = near.withColumn(f"y{i}", left / F.col(f"l{i}{i}"))
        total = total + F.col(f"y{i}") ** 2
    return near.withColumn("d", total).select(*rows.columns, "d")


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and ``size`` (logarithm of its determinant) of each ``cell``'s vectors."""
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    sums = core.groupBy("cell").agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)], *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs])
    cov = [[F.col(f"c{i}{j}") + F.lit(FLOORS[i] ** 2 if i == j else 0.0) for j in range(i + 1)] for i in range(SIZE)]
    for name, value in _root(cov).items():
        sums = sums.withColumn(name, value)
    return sums.drop(*[f"c{i}{j}" for i, j in pairs]).withColumn("size", sum((F.log(f"l{i}{i}") for i in range(SIZE)), F.lit(0.0)))


def _refine(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the ``CORE`` of each cell's vectors that is nearest to the given ones."""
    near = _distance(rows, estimates)
    limits = write_once(near.groupBy("cell").agg(F.percentile_approx("d", F.lit(CORE), F.lit(1000)).alias("limit")), "core-limits")
    return write_once(_estimate(near.join(limits, "cell").filter(F.col("d") <= F.col("limit"))), "core-estimates")


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates: medians and quartiles for start 0, a few vectors chosen by hash for the others."""
    first = rows.filter("start = 0")
    middle = first.groupBy("cell").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], F.lit(1000)).alias(f"q{i}") for i in range(SIZE)])
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOORS[i]))
    known = [F.col(f"q{i}")[1].alias(f"m{i}") for i in range(SIZE)]
    known += [(spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(SIZE) for j in range(i + 1)]
    chosen = top_k_per_group(rows.filter("start > 0"), ["cell"], [F.xxhash64(*rows.columns)], START_VECTORS, "place")
    return write_once(middle.select("cell", *known).unionByName(_estimate(chosen).drop("size")), "start-estimates")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor per ``cell`` of the vectors ``x0`` to ``x3``.

    Refining can end in a core that is not the most compact one. Several starts are therefore
    refined a little, and the one whose covariance has the smallest determinant goes on.
    """
    start = F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))).alias("start")
    tried = rows.withColumnRenamed("cell", "home").select("*", start).withColumn("cell", F.xxhash64("home", "start"))
    estimates = _starts(tried)
    for _ in range(TRIAL_ROUNDS):
        estimates = _refine(tried, estimates)
    homes = tried.select("cell", "home").distinct()
    best = estimates.join(homes, "cell").drop("cell").groupBy("home").agg(F.min_by(F.struct(*[c for c in estimates.columns if c != "cell"]), "size").alias("best"))
    estimates = write_once(best.select(F.col("home").alias("cell"), "best.*"), "best-estimates")
    for _ in range(ROUNDS):
        estimates = _refine(rows, estimates)
    return estimates.drop("size")


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``key``, the statistics, ``base_failed``, ``kept`` and ``distance`` (squared; null if not judged by it)."""
    facts = docs.select(docs[key].alias("id"), docs[language].cast("string").alias("language"), docs[source].cast("string").alias("origin"), text_statistics(docs[text]).alias("s"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    facts = write_once(facts.select("id", "language", "origin", "s.*").withColumn("base_failed", failed), "text-statistics")

    passed = facts.filter(~F.col("base_failed"))
    sizes = passed.groupBy("language", "origin").agg(F.count(F.lit(1)).alias("n")).withColumn("own", F.col("n") >= LEAST_GROUP)
    cell = F.when(F.col("own"), F.xxhash64("language", "origin", F.lit(1))).otherwise(F.xxhash64("language", F.lit(2)))
    cells = sizes.select("language", "origin", cell.alias("cell"), "n")
    enough = cells.groupBy("cell").agg(F.sum("n").alias("all")).filter(F.col("all") >= LEAST_GROUP)
    cells = write_once(cells.join(enough, "cell").select(F.col("language").alias("cl"), F.col("origin").alias("co"), "cell"), "text-groups")
    own_cell = F.col("language").eqNullSafe(F.col("cl")) & F.col("origin").eqNullSafe(F.col("co"))
    placed = facts.join(cells, own_cell, "left").drop("cl", "co")
    vectors = write_once(placed.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "text-vectors")

    judged = vectors.filter(~F.col("base_failed") & F.col("cell").isNotNull())
    near = write_once(_distance(judged, robust_estimates(judged)), "text-distances")
    # Where the core's spread understates the group's, distances shrink to the usual median.
    scale = near.groupBy("cell").agg(F.greatest(F.lit(1.0), F.percentile_approx("d", F.lit(0.5), F.lit(1000)) / MEDIAN).alias("scale"))
    near = near.join(scale, "cell").withColumn("distance", F.col("d") / F.col("scale")).drop("d", "scale")
    rest = vectors.filter(F.col("base_failed") | F.col("cell").isNull()).withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUT)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return near.unionByName(rest).select(F.col("id").alias(key), *names, kept.alias("kept"), "distance")
