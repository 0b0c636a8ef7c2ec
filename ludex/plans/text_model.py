"""Whether a review recommends its item, learnt from the texts of earlier years."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.text_features import hashed_text
from ludex.session import written

REGULARISATION = 1e-3
ROUNDS = 15


def train_recommendation(reviews: DataFrame) -> LogisticRegressionModel:
    """A logistic regression on the words and letter runs of review texts."""
    known = hashed_text(reviews.select("review", F.col("recommend").cast("double").alias("label")), "review", "features")
    model = LogisticRegression(maxIter=ROUNDS, regParam=REGULARISATION, standardization=False)
    return model.fit(written(known.select("label", "features"), "review_features"))


def with_probability(reviews: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """The reviews with the model's ``probability`` that they recommend; it depends on the text alone."""
    judged = model.setProbabilityCol("__both").transform(hashed_text(reviews, "review", "features"))
    return judged.select(*reviews.columns, vector_to_array("__both")[1].alias("probability"))


def predict_newest_year(reviews: DataFrame, out: str) -> DataFrame:
    """The newest year's reviews with the chance that they recommend their item.

    The model learns from all earlier years and is saved at ``out`` for later reviews.
    Without earlier reviews the probability is null; if these all agree, it is their
    smoothed share, and no model is saved.
    """
    columns = ["user_id", "posted", "item_id", "recommend", "review"]
    newest = reviews.agg(F.max("year_posted")).first()[0]
    asked = reviews.where(F.col("year_posted") == newest).select(columns)
    earlier = reviews.where(F.col("year_posted") < newest)
    yes, n = earlier.agg(F.count_if("recommend"), F.count(F.lit(1))).first()
    if yes in (0, n):
        return asked.withColumn("probability", F.lit((yes + 1) / (n + 2) if n else None).cast("double"))
    train_recommendation(earlier).write().overwrite().save(out)
    return with_probability(asked, LogisticRegressionModel.load(out))
