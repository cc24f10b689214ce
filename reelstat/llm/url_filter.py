"""URL filtering by rules and, where no rule fits, by two character language models.

URLs that a rule accepts or rejects are the training text of two variable-order Markov
models over characters. Counts of contexts of three characters are smoothed with those of
two, one and none (Witten-Bell: a context that many different characters follow trusts its
own counts less). A URL's score is the mean over its characters of the log-likelihood
under the accepted URLs' model less that under the rejected ones' model. The cut-off is a
low quantile of the scores of accepted URLs that were kept out of the counts.

Everything is built-in expressions over a table of distinct four-character strings.

The models read the whole URL, with its host in lower case; rules look at host and path.

Defined cases: a URL without ``://`` has empty host and path and fits no rule, but is scored
like any other. A null or empty URL is allowed for lack of evidence: the cut-off is never
above zero. Without accepted or
without rejected URLs everything outside the rules is allowed. Repeated rows are judged
alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import write_once

SIZE = 4  # a character and the three before it
START = "\x02"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def whole_address(url: Column) -> Column:
    """The URL with scheme, query and fragment, and A-Z lower-cased in scheme and host; empty for null."""
    front = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.coalesce(F.concat(F.translate(front, UPPER, LOWER), F.substr(url, F.length(front) + 1)), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(place: Column) -> Column:
    padded = F.concat(F.lit(START * (SIZE - 1)), place)
    return F.transform(F.sequence(F.lit(1), F.length(place)), lambda i: F.substr(padded, i, F.lit(SIZE)))


def _log_likelihood(count: str, total: int, kinds: int) -> Column:
    """Smoothed log probability of each string's last character after its others."""
    alphabet = 256
    last = F.substring("gram", SIZE, 1)
    odds = (F.sum(count).over(Window.partitionBy(last)) + F.lit(kinds / alphabet)) / F.lit(total + kinds)
    for size in range(1, SIZE):
        context = F.substring("gram", SIZE - size, size)
        here = F.sum(count).over(Window.partitionBy(F.substring("gram", SIZE - size, size + 1)))
        after = Window.partitionBy(context)
        seen = F.sum(count).over(after)
        different = F.size(F.collect_set(F.when(F.col(count) > 0, last)).over(after))
        odds = F.when(seen > 0, (here + different * odds) / (seen + different)).otherwise(odds)
    return F.log(odds)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", lost: float = 0.01) -> DataFrame:
    """``key, host, path, rule, verdict, score``; ``rules`` are pairs such as ``("example.org/en/", "allow")``.

    ``lost`` is the share of accepted URLs that the cut-off may lie above.
    """
    host, path = split_url(pages[url])
    parts = pages.select(pages[key].alias("id"), host.alias("host"), path.alias("path"), whole_address(pages[url]).alias("place"))
    ruled = write_once(parts.withColumn("chosen", first_rule(F.col("host"), F.col("path"), rules)), "ruled-urls")

    # One row per distinct address; a fifth of the labelled ones calibrate and are not counted.
    places = ruled.groupBy("place").agg(F.max("chosen.verdict").alias("verdict")).filter("place != ''")
    counted = F.pmod(F.xxhash64("place"), F.lit(5)) > 0
    spread = places.select("place", "verdict", counted.alias("counted"), F.explode(_grams(F.col("place"))).alias("gram"))
    counts = spread.groupBy("gram").agg(
        F.count_if(F.col("counted") & (F.col("verdict") == "allow")).alias("good"), F.count_if(F.col("counted") & (F.col("verdict") == "block")).alias("bad")
    )
    counts = write_once(counts, "url-characters")
    last = F.substring("gram", SIZE, 1)
    sums = counts.agg(*[f for c in ("good", "bad") for f in (F.sum(c), F.count_distinct(F.when(F.col(c) > 0, last)))]).first()
    if not sums[0] or not sums[2]:
        return _verdicts(ruled.withColumn("score", F.lit(0.0)), 0.0, key)

    ratio = _log_likelihood("good", sums[0], sums[1]) - _log_likelihood("bad", sums[2], sums[3])
    # Some strings stand in nearly every URL. Spark sends a small table to all tasks and splits the rows of such a string beyond that.
    table = write_once(counts.select("gram", ratio.alias("ratio")), "url-odds")
    scores = write_once(spread.join(table, "gram").groupBy("place").agg(F.avg("ratio").alias("score"), F.first("verdict").alias("known"), F.first("counted").alias("counted")), "url-scores")
    cut = scores.filter("not counted and known = 'allow'").agg(F.percentile_approx("score", F.lit(lost), F.lit(10_000))).first()[0]
    return _verdicts(ruled.join(scores.select("place", "score"), "place", "left"), min(0.0, cut or 0.0), key)


def _verdicts(scored: DataFrame, cut: float, key: str) -> DataFrame:
    score = F.coalesce("score", F.lit(0.0))
    own = F.when(score >= cut, F.lit("allow")).otherwise(F.lit("block"))
    return scored.select(F.col("id").alias(key), "host", "path", F.col("chosen.rule").alias("rule"), F.coalesce("chosen.verdict", own).alias("verdict"), score.alias("score"))
