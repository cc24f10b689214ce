"""Toxicity scores from gradient-boosted trees over dense text features.

Features of a whole text: how dense, how strong and how varied its lexicon terms are, how
many stand near a second-person word, and its rates of capitals, exclamation, symbols,
punctuation, digits and obfuscation (symbols or digits between letters). The lexicon holds
the words and word beginnings that labelled toxic texts use far more often than others. The
trees' output is calibrated by isotonic regression on rows that the trees did not see.

Training uses a bounded sample of labelled rows (``sample_rows`` of ``labelled_sample``). Terms are weighed on one
half of the sample for the other half's features, so that the trees do not learn from terms
that merely single out training texts.

Defined cases: null and empty texts have all features zero and get a score like any other.
Rows without a label are not learned from. If the sample lacks one of the two labels, every
score is the share of toxic rows in it (0 without rows).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import write_once

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
PREFIXES = (4, 5)
LEXICON_TERMS = 4000
LEAST_WEIGHT = 1.5
NEAR = 3
WORD = re.compile(r"[^\W\d_]+")

# Byte classes: 1 letter, 2 capital, 3 digit, 4 exclamation, 5 symbol, 6 other punctuation.
_CLASS = np.zeros(256, np.int64)
for _kind, _bytes in ((6, range(33, 127)), (1, range(97, 123)), (1, range(128, 256)), (2, range(65, 91)), (3, range(48, 58)), (4, b"!?"), (5, b"#*$%&|<>@~^")):
    _CLASS[list(_bytes)] = _kind
FEATURES = 15


class Weights(dict):
    """Weight of any word: the largest of its own and its beginnings' (0 if none is a term)."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        get = self.terms.get
        self[word] = out = max(get(word, 0.0), *(get(word[:n] + "*", 0.0) for n in PREFIXES))
        return out


def text_features(text: str | None, weights: Weights) -> list[float]:
    if not text:
        return [0.0] * FEATURES
    kinds = _CLASS[np.frombuffer(text.encode(), np.uint8)]
    size = len(kinds)
    share = (np.bincount(kinds, minlength=7) / size).tolist()
    letter = (kinds == 1) | (kinds == 2)
    hidden = np.count_nonzero(letter[:-2] & letter[2:] & ((kinds[1:-1] == 3) | (kinds[1:-1] == 5))) if size > 2 else 0
    words = WORD.findall(text.lower())
    count = max(1, len(words))
    found = np.fromiter(map(weights.__getitem__, words), float, len(words))
    hits = np.flatnonzero(found)
    near = 0
    if len(hits):
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits.tolist())
    capitals = share[2] / max(1e-9, share[1] + share[2])
    return [
        len(hits) / count,
        float(found.sum()) / count,
        float(found.max(initial=0.0)),
        math.log1p(len(hits)),
        math.log1p(len(distinct := {words[i] for i in hits.tolist()})),
        math.log1p(sum(map(weights.__getitem__, distinct))),
        near / count,
        math.log1p(near),
        capitals,
        *share[3:7],
        hidden / count,
        math.log1p(len(words)),
    ]


def feature_column(text: Column, terms: list[dict[str, float]], which: Column, spark) -> Column:
    """Feature arrays; ``which`` picks the lexicon of each row."""
    shared = spark.sparkContext.broadcast(terms)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weights = [Weights(t) for t in shared.value]
        for texts, picks in batches:
            yield pd.Series([text_features(t, weights[k]) for t, k in zip(texts, picks, strict=True)])

    return features(text, which)


def _weigh(toxic: pd.Series, clean: pd.Series, toxic_rows: int, clean_rows: int) -> pd.Series:
    """Log odds of a term in toxic against clean texts, less one and a half standard errors."""
    odds = lambda k, n: np.log((k + 0.5) / (n - k + 0.5))
    return odds(toxic, toxic_rows) - odds(clean, clean_rows) - 1.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Terms from the sample's half 0, from its half 1, and from all of it."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = F.transform(words, lambda w: F.array(w, *[F.when(F.length(w) >= n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in PREFIXES]))
    seen = sample.select("half", "label", F.explode(F.array_distinct(F.flatten(terms))).alias("term")).filter("term != ''")
    counts = [F.count_if((F.col("half") == h) & (F.col("label") == y)).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)]
    rows = {(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    total = {y: rows.get((0, y), 0) + rows.get((1, y), 0) for y in (0, 1)}
    toxic, clean = F.col("n01") + F.col("n11"), F.col("n00") + F.col("n10")
    lead = toxic / max(1, total[1]) - 4 * clean / max(1, total[0])
    top = seen.groupBy("term").agg(*counts).filter((toxic >= 3) & (lead > 0)).orderBy(lead.desc(), "term").limit(LEXICON_TERMS).toPandas()
    out = []
    for halves in ((0,), (1,), (0, 1)):
        hit, miss = sum(top[f"n{h}1"] for h in halves), sum(top[f"n{h}0"] for h in halves)
        weight = _weigh(hit, miss, sum(rows.get((h, 1), 0) for h in halves), sum(rows.get((h, 0), 0) for h in halves))
        keep = (hit >= 3) & (weight > LEAST_WEIGHT)
        out.append(dict(zip(top["term"][keep], weight[keep].astype(float), strict=True)))
    return out


def score_texts(docs: DataFrame, labelled: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a score column from 0 to 1, learned from ``labelled`` (``text``, ``label``)."""
    spark = docs.sparkSession
    usable = labelled.select("text", F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    mark = F.pmod(F.xxhash64("text"), F.lit(1000))
    sample = write_once(usable.select("*", F.pmod(mark, F.lit(2)).alias("half"), (mark >= 700).alias("later")), "toxicity-sample")
    rows = {(r.later, r.label): r["count"] for r in sample.groupBy("later", "label").count().collect()}
    if len(rows) < 4:
        toxic = sum(n for (_, y), n in rows.items() if y)
        return docs.withColumn(into, F.lit(toxic / max(1, sum(rows.values()))))

    lexicons = learn_lexicons(sample)
    other_half = (1 - F.col("half")).cast("int")
    known = write_once(sample.select("label", "later", feature_column(F.col("text"), lexicons, other_half, spark).alias("dense")), "toxicity-features")
    known = known.select("later", F.col("label").cast("double").alias("label"), array_to_vector("dense").alias("features"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(known.filter("not later").coalesce(2))
    raw = vector_to_array("probability")[1]
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(trees.transform(known.filter("later")).select("label", raw.alias("raw")).coalesce(1))

    # The input's columns travel inside one struct, out of the way of the models' columns.
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), feature_column(docs[text], lexicons, F.lit(2), spark).alias("dense"))
    scored = calibrated.transform(trees.transform(packed.select("doc", array_to_vector("dense").alias("features"))).select("doc", raw.alias("raw")))
    return scored.select("doc.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias(into))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", sample_rows: int = 12_000) -> DataFrame:
    """``text, label`` of about ``sample_rows`` labelled rows, the same on every run.

    The labels are thinned by a hash of their key first, so the side that is broadcast is
    bounded by ``sample_rows`` and the texts are not shuffled.
    """
    usable = labels.groupBy(F.col(key).alias("k")).agg(F.max(label).alias("label")).filter("k is not null and label is not null")
    steps = 1_000_000
    part = steps * sample_rows // max(sample_rows, usable.count())
    some = usable.filter(F.pmod(F.xxhash64("k"), F.lit(steps)) < part)
    return docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(some), "k").select("text", "label")
