"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

ENGLISH = "the quick brown fox jumps over the lazy dog while the sun sets over the hills and the river runs on "
SCHEMA = "doc_id long, text string, lang string, language string, toxicity double, Shared int"


def documents(spark, languages):
    rows = [(i, f"{ENGLISH * 3} number {i}", name, "kept", 0.5, i) for i, name in enumerate(languages)]
    return spark.createDataFrame([*rows, (100, None, None, None, None, None), (101, "", "en", None, None, None), (102, "12 34 !", None, None, None, None)], SCHEMA)


def test_language_stage_keeps_known_text_and_all_columns(spark):
    docs = documents(spark, ["en"] * 40 + [None] * 5)
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(45))


def test_language_stage_keeps_everything_without_a_known_language(spark):
    docs = documents(spark, [None] * 5)
    assert corpus_pipeline.drop_unknown_language(spark, docs, "").count() == docs.count()
    assert corpus_pipeline.drop_unknown_language(spark, docs.limit(0), "").count() == 0


def test_toxicity_stage_drops_toxic_text_only(spark, tmp_path):
    """Insults here are made up for the test."""
    rows = [(i, f"you are a worthless idiot, you {i}!" if i % 4 == 0 else f"{ENGLISH}{i}") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", None, None, None) for i, t in rows] + [(900, None, None, None, None, None), (901, "", None, None, None, None)], SCHEMA)
    spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4} | {900, 901}


def test_copy_stages_keep_one_of_each(spark):
    docs = documents(spark, ["en"] * 3)
    twice = docs.union(docs.selectExpr("doc_id + 200", "text", "lang", "language", "toxicity", "Shared"))
    assert corpus_pipeline.drop_exact_copies(spark, twice, "").count() == 5  # null and empty texts are one
    assert corpus_pipeline.drop_near_copies(spark, twice, "").columns == docs.columns
