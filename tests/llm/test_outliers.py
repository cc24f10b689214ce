from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from reelstat.llm import outliers


def slow_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "x " * 40, "a b c d e f g h i\n" * 3, "é　ü #1 <b>\n\n \n#1\n#1", "w " * 30_000]
    texts += [" ".join(rng.choice(["a", "b", "c"], rng.integers(8, 60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").repartition(4)
    got = df.select("id", outliers.text_statistics(df.text).alias("s")).select("id", "s.*").collect()
    for r in got:
        assert tuple(r)[1:] == slow_statistics(texts[r.id]), texts[r.id][:80]


def rows_of(count, rng):
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 9)))
    return [" ".join(word() for _ in range(rng.integers(60, 200))) for _ in range(count)]


def test_far_texts_are_rejected_and_usual_ones_stay(spark):
    rng = np.random.default_rng(2)
    texts = rows_of(200, rng)
    odd = [re.sub(" ", "### ", texts[0]), " ".join(w * 6 for w in texts[1].split())]  # made-up noise
    docs = [(i, t, "aa", "s" if i % 3 else None, 1.0) for i, t in enumerate(texts)] + [(1000 + i, t, "aa", "s", None) for i, t in enumerate(odd)]
    docs += [(2000, None, None, None, None), (2001, texts[5], None, None, None), (2001, texts[5], None, None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, cell double")
    got = outliers.judge_texts(df).collect()
    assert len(got) == len(docs)
    lost = {r.doc_id for r in got if not r.kept}
    assert lost >= {1000, 1001, 2000}
    assert len(lost) <= 3 + 2
    assert outliers.judge_texts(df.limit(0)).count() == 0


def test_moderate_noise_is_rejected_and_chance_events_stay(spark):
    rng = np.random.default_rng(7)
    texts = rows_of(200, rng)
    words = [t.split() for t in texts]
    # Made-up noise: about 12 % symbols; 12 repeated lines per 100 words; long texts with a quarter of their words in repeated passages.
    symbols = [" ".join(w + "#" * (i % 5 < 3) for i, w in enumerate(own)) for own in words[:5]]
    lines = ["\n".join(" ".join(own[i : i + 7]) + "\nabc" for i in range(0, len(own), 7)) for own in words[5:10]]
    long = [sum(words[i : i + 4], []) for i in range(10, 30, 4)]
    passages = [" ".join(own + own[: len(own) // 7]) for own in long]
    # What clean short texts hold by chance: a few symbols, a repeated line, a sentence said twice.
    chance = [" ".join(["#5", "&", "7%", *words[30][:30]]), "\n".join(["abc", *words[31][:30], "abc"]), " ".join(words[32][:60] + words[32][:9])]
    rows = [(i, t) for i, t in enumerate([*texts, *chance, *symbols, *lines, *passages])]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'aa' as lang", "'s' as source")
    lost = {r.doc_id for r in outliers.judge_texts(df).collect() if not r.kept}
    clean = len(texts) + len(chance)
    assert lost >= set(range(clean, len(rows)))
    assert len(lost) <= len(rows) - clean + 2
    assert not lost & set(range(len(texts), clean))


def test_estimates_ignore_a_minority_far_away(spark):
    rng = np.random.default_rng(4)
    near, far = rng.normal(0, 1, (800, 4)), rng.normal(40, 1, (150, 4))
    rows = [(1, *map(float, x)) for x in np.concatenate([near, far])]
    found = outliers.robust_estimates(spark.createDataFrame(rows, "cell int, x0 double, x1 double, x2 double, x3 double")).first()
    assert all(abs(found[f"m{i}"]) < 0.3 for i in range(4))
    assert all(found[f"l{i}{i}"] < 1.5 for i in range(4))


def test_another_start_wins_where_medians_mislead(spark, monkeypatch):
    """Outliers near both medians, but off the line on which the other vectors lie."""
    rng = np.random.default_rng(1)
    along = rng.uniform(-10, 10, 760)
    line = np.stack([along, along + rng.normal(0, 0.3, 760), *rng.normal(0, 1, (2, 760))], axis=1)
    off = np.stack([rng.normal(7, 0.5, 240), rng.normal(-7, 0.5, 240), *rng.normal(0, 1, (2, 240))], axis=1)
    rows = spark.createDataFrame([(1, i, *map(float, x)) for i, x in enumerate(np.concatenate([line, off]))], "cell int, id int, x0 double, x1 double, x2 double, x3 double")
    assert outliers.robust_estimates(rows).first().l11 < 0.6
    monkeypatch.setattr(outliers, "STARTS", 1)
    assert outliers.robust_estimates(rows).first().l11 > 3
