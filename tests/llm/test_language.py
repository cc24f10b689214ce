from __future__ import annotations

import numpy as np
import pandas as pd

from reelstat.llm import language, queries

# Made-up training texts.
SAMPLE = pd.DataFrame({"language": ["aa", "aa", "bb"], "text": ["banana bandana " * 9, "ananas " * 9, "xyloxx zyxxy " * 9]})


def slow_code_length(model_texts: list[str], text: str, depth: int, least: int, every: list[str]) -> float:
    """Escape by escape, straight from the definition."""
    stream = lambda texts: ("\n" * depth).join(["", *sorted(texts)]).encode()
    own, alphabet = stream(model_texts), set(b"".join(stream(t) for t in every))
    grams = lambda s, n: [s[i : i + n] for i in range(len(s) - n + 1)]
    padded, bits = b"\n" * depth + text.encode(), 0.0
    for i in range(depth, len(padded)):
        odds, escaped = None, 1.0
        for size in range(depth, -1, -1):
            context = padded[i - size : i]
            if size and (any(c not in alphabet for c in context) or sum(grams(stream(t), size).count(context) for t in every) < least):
                continue
            after = [g[-1] for g in grams(own, size + 1) if g[:-1] == context]
            if not after:
                continue
            if padded[i] in after:
                odds = escaped * after.count(padded[i]) / (len(after) + len(set(after)))
                break
            escaped *= len(set(after)) / (len(after) + len(set(after)))
        bits -= np.log2(odds if odds is not None else escaped / 256)
    return bits


def test_code_lengths_match_the_definition():
    model = language.train(SAMPLE, depth=3, least=2)
    texts = ["banana", "xylo banx", "q?", "é"]
    got = language.code_lengths(model, [t.encode() for t in texts])
    groups = [["banana bandana " * 9, "ananas " * 9], ["xyloxx zyxxy " * 9]]
    want = [[slow_code_length(g, t, 3, 2, groups) for g in groups] for t in texts]
    assert np.allclose(got, want, rtol=1e-4)


def test_a_text_does_not_depend_on_its_neighbours():
    model = language.train(SAMPLE)
    alone = language.code_lengths(model, [b"banana"])
    beside = language.code_lengths(model, [b"xyloxx", b"banana", b"zz"])
    assert np.allclose(alone[0], beside[1])


def test_odd_texts(spark):
    rows = [(1, None, "aa"), (2, "", "aa"), (3, "12 !? 34", None), (4, "banana", None), (4, "banana", None), (None, "xyloxx " * 40_000, "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labelled = spark.createDataFrame(SAMPLE)
    got = language.identify(docs, labelled, "text", "language", into="found").select("doc_id", "found.*", "score").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa", "aa", "bb"]
    assert all(0 <= r[2] <= 1 for r in got)
    none = language.identify(docs, labelled.limit(0), "text", "language", into="found")
    assert {r.found.lang_pred for r in none.collect()} == {"und"}


def test_copies_take_one_place_in_the_sample(spark):
    # Made-up texts, each forty times; one of them in two languages.
    rows = [("aa", f"text {i % 10}") for i in range(400)] + [("bb", "text 1")] * 40 + [(None, "text 1"), ("aa", None), ("aa", "")]
    labelled = spark.createDataFrame(rows, "language string, text string").repartition(4)
    sample = language.training_sample(labelled, "text", "language", texts_per_language=6)
    assert len(sample) == len(sample.drop_duplicates()) == 7
    assert sample["language"].value_counts().to_dict() == {"aa": 6, "bb": 1}


def test_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    unseen = queries.document_languages(spark, sf).filter("held_out").join(docs, "doc_id").toPandas()
    assert (unseen["lang_pred"] == unseen["lang"]).mean() > 0.95


def test_a_language_with_only_long_texts_is_learned(spark):
    rows = [("aa", f"lorem{i} ipsum dolor sit amet " * 5) for i in range(30)] + [("bb", f"quick{i} brown fox jumps over " * 400) for i in range(30)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    short = spark.createDataFrame([("brown fox jumps over quick fox",), ("dolor sit amet ipsum",)], "text string")
    found = [r.language_found.lang_pred for r in language.identify(short, labelled).collect()]
    assert found == ["bb", "aa"]
    sample = language.training_sample(labelled, "text", "lang", chars_per_language=20_000)
    assert sample.groupby("language")["text"].apply(lambda t: t.str.len().sum()).to_dict() == {"aa": sum(len(t) for n, t in rows if n == "aa"), "bb": 20_000}
