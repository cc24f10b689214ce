"""Score prediction from catalog attributes with Spark MLlib.

Features: genres and countries as multi-hot vectors (CountVectorizer over the trimmed
parts, binary), the release decade one-hot encoded, and log-scaled vote and collection
counts with their squares and product, and the number of genres and countries. Titles,
directors, summaries and the score itself are not features. The score is mostly an additive
effect of each genre, country and decade plus a smooth popularity trend, so a lightly
regularised linear regression fits it; training, scoring and evaluation are distributed
MLlib stages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.text import tag_parts
from reelstat.operators.periods import bucket

log = logging.getLogger(__name__)

LABEL = "rating_score"


# No name is left out, however many there are.
WHOLE_VOCABULARY = 2**31 - 1


def _names(column: str) -> Column:
    """Distinct tag names, also without the wide spaces (U+3000) that some exports put around them."""
    wide = F.transform(tag_parts(column), lambda x: F.btrim(x, F.lit(" \u3000")))
    return F.array_distinct(F.filter(wide, lambda x: x != ""))


def feature_frame(catalog: DataFrame) -> DataFrame:
    """Model inputs derived from a cleaned catalog."""
    return catalog.select(
        "movie_id",
        F.col(LABEL).cast("double").alias(LABEL),
        _names("genres").alias("genre_parts"),
        _names("countries").alias("country_parts"),
        bucket("year").cast("string").alias("decade"),
        F.log1p(F.greatest(F.col("rating_count"), F.lit(0)).cast("double")).alias("log_votes"),
        F.log1p(F.greatest(F.col("collect_count"), F.lit(0)).cast("double")).alias("log_collects"),
    ).withColumns(
        {
            "log_votes_sq": F.col("log_votes") * F.col("log_votes"),
            "log_collects_sq": F.col("log_collects") * F.col("log_collects"),
            "log_product": F.col("log_votes") * F.col("log_collects"),
            "n_genres": F.size("genre_parts").cast("double"),
            "n_countries": F.size("country_parts").cast("double"),
        }
    )


def score_pipeline(regularisation: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            CountVectorizer(inputCol="genre_parts", outputCol="genre_vec", binary=True, minDF=1.0, vocabSize=WHOLE_VOCABULARY),
            CountVectorizer(inputCol="country_parts", outputCol="country_vec", binary=True, minDF=1.0, vocabSize=WHOLE_VOCABULARY),
            StringIndexer(inputCol="decade", outputCol="decade_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["decade_idx"], outputCols=["decade_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[
                    "genre_vec",
                    "country_vec",
                    "decade_vec",
                    "log_votes",
                    "log_collects",
                    "log_votes_sq",
                    "log_collects_sq",
                    "log_product",
                    "n_genres",
                    "n_countries",
                ],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol=LABEL, regParam=regularisation, elasticNetParam=0.0),
        ]
    )


@dataclass
class Evaluation:
    test_rmse: float
    baseline_rmse: float
    test_rows: int


def rmse(df: DataFrame, prediction: str, label: str = LABEL) -> DataFrame:
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


def fit_and_predict(train: DataFrame, test: DataFrame, model_path: str | None = None) -> tuple[DataFrame, Evaluation]:
    """Train on ``train``, save the model when ``model_path`` is given, and predict ``test``.

    Predictions are clamped to the score range [0, 10]. The evaluation compares the test
    RMSE with that of always predicting the mean training score.
    """
    model: PipelineModel = score_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).withColumn("predicted_score", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0)))
    mean_train = train.agg(F.avg(LABEL)).scalar()
    metrics = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_score") - F.col(LABEL), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(mean_train - F.col(LABEL), 2))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    evaluation = Evaluation(float(metrics["model"] or 0.0), float(metrics["baseline"] or 0.0), int(metrics["n"]))
    log.info("test RMSE %.4f, mean-score baseline RMSE %.4f over %d rows", evaluation.test_rmse, evaluation.baseline_rmse, evaluation.test_rows)
    return scored.select("movie_id", "predicted_score"), evaluation
