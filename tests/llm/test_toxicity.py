from __future__ import annotations

from reelstat.llm import queries, toxicity


def test_features_of_odd_texts():
    weights = toxicity.Weights({"fool": 2.0, "dolt*": 3.0})
    assert toxicity.text_features(None, weights) == toxicity.text_features("", weights) == [0.0] * toxicity.FEATURES
    made_up = toxicity.text_features("You doltish FOOL, f00l!", weights)
    assert made_up[2] == 3.0 and made_up[5] > 0 and made_up[7] > 0
    assert len(toxicity.text_features("x" * 300_000, weights)) == toxicity.FEATURES


def test_without_both_labels_every_score_is_the_share(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, raw string").withColumnRenamed("raw", "text").withColumnRenamed("doc_id", "features")
    labelled = spark.createDataFrame([("a", 0), (None, None)], "text string, label int")
    got = toxicity.score_texts(docs, labelled)
    assert got.columns == ["features", "text", "toxicity"]
    assert {r.toxicity for r in got.collect()} == {0.0}
    assert toxicity.score_texts(docs.limit(0), labelled.limit(0)).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"  # the small tables hold too few toxic texts to judge by
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = queries.document_toxicity(spark, folder)
    unseen = got.filter("held_out").join(labels, "doc_id").toPandas()
    assert ((unseen["score"] >= 0.7) == (unseen["predicted"] == 1)).all()
    assert unseen["score"].between(0, 1).all()
    toxic = unseen["toxic"] == 1
    assert (unseen["predicted"][toxic] == 1).mean() > 0.9
    assert (unseen["predicted"][~toxic] == 0).mean() > 0.98
