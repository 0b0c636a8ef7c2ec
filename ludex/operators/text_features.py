"""Hashed features of texts in any language: words and runs of letters."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import word_tokens

FEATURES = 1 << 17
LETTERS = 4  # in a run


def hashed_text(rows: DataFrame, text: str, features: str) -> DataFrame:
    """``rows`` with a sparse unit vector ``features`` of the words and letter runs in ``text``.

    Runs of letters tell related forms of a word apart from others in any language.  A text
    without words, null included, has the zero vector.
    """
    words = word_tokens(F.coalesce(F.col(text), F.lit("")))
    letters = F.split(F.array_join("__words", " "), "")
    runs = NGram(n=LETTERS, inputCol="__letters", outputCol="__runs")
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__counts")
    grams = runs.transform(rows.withColumn("__words", words).withColumn("__letters", letters))
    counted = hashed.transform(grams.withColumn("__grams", F.concat("__words", "__runs")))
    scaled = Normalizer(inputCol="__counts", outputCol=features).transform(counted)
    return scaled.drop("__words", "__letters", "__runs", "__grams", "__counts")
