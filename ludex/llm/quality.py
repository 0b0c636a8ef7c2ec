"""Quality filter: a document classifier combined with what its site is known for.

A logistic regression on simple measures of the text gives each document's own evidence.
Hosts, and paths within hosts, get posteriors by grouped aggregation: a site with many
documents speaks for itself, one with few is drawn towards its host, and a host towards
the whole corpus.  How strongly follows from how much sites really differ.  What a site is
known for comes from its other documents: a document's own evidence counts once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import stored

SYMBOLS = "!#$%&*+/<=>@[\\]^_{|}~"


def measures(text: str | None) -> list[float]:
    """Shares of capital words, of distinct words, of symbols, and the words' number and length."""
    text = text or ""
    words = text.split()
    count, size = max(1, len(words)), max(1, len(text))
    return [
        sum(map(str.isupper, words)) / count,
        len(set(words)) / count,
        min(1.0, 10 * sum(map(text.count, SYMBOLS)) / size),
        math.log1p(len(words)),
        min(30.0, size / count),
    ]


def measured(text: Column) -> Column:
    """``measures`` of a text column."""

    @F.pandas_udf("array<double>")
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return each(F.coalesce(text, F.lit("")))


@dataclass
class QualityModel:
    """The classifier's weights, and a small table of what sites are known for."""

    weights: list[float]
    intercept: float
    prior: float
    sites: DataFrame


def chance_of(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def log_odds(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def shrunk(sites: DataFrame, parent) -> DataFrame:
    """``sites`` (with ``good`` of ``n`` documents) and their posterior given the parent's mean.

    The parent counts as ``strength`` documents, as the spread between sites suggests: a
    method-of-moments fit of a beta prior.
    """
    parent = F.lit(parent) if isinstance(parent, float) else F.col(parent)
    noise = parent * (1 - parent)
    spread = sites.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent, 2)) - F.sum(noise),
        F.sum("n") - F.count("*"),
        F.avg(noise),
    ).first()
    between = max(1e-6, (spread[0] or 0) / max(1, spread[1] or 0))
    strength = min(1e6, max(1.0, (spread[2] or 0) / between - 1))
    posterior = (F.col("good") + strength * parent) / (F.col("n") + strength)
    return sites.withColumns({"posterior": posterior, "strength": F.lit(strength)})


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits classifier and site counts; docs need doc_id, host, path and measures.

    All labelled documents train the classifier, and all documents count for their sites by
    its estimate.  None if the labels don't hold both kinds.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    docs = stored(docs.select("doc_id", "host", "path", "measures").join(labels, "doc_id", "left"), "quality_measures")
    known = docs.where("label is not null")
    prior = known.agg(F.avg("label")).first()[0]
    if prior is None or not 0 < prior < 1:
        return None
    fitted = LogisticRegression(featuresCol="vector", labelCol="label", maxIter=25, regParam=1e-4).fit(
        known.select("label", array_to_vector("measures").alias("vector"))
    )
    model = QualityModel(fitted.coefficients.tolist(), fitted.intercept, prior, docs.limit(0))
    model.sites = site_counts(docs.select("host", "path", evidence(model).alias("evidence")))
    return model


def site_counts(judged: DataFrame) -> DataFrame:
    """Expected good documents of each host and path, of its host, and the parents' strengths.

    ``judged`` has host, path and evidence for every document.
    """
    paths = judged.groupBy("host", "path").agg(F.sum(chance_of(F.col("evidence"))).alias("good"), F.count("*").alias("n"))
    paths = stored(paths, "quality_paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else overall
    hosts = shrunk(hosts, overall).select(
        F.col("host").alias("of_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n"),
        F.col("strength").alias("host_strength"), F.col("posterior").alias("host_posterior"),
    )
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    paths = shrunk(paths, "host_posterior").withColumns({"of_path": F.col("path"), "overall": F.lit(overall)})
    return stored(paths.drop("host", "path", "posterior", "host_posterior"), "quality_sites")


def known_without(own: Column) -> Column:
    """A site's posterior from its other documents, ``own`` being this one's share."""
    host = (F.col("host_good") - own + F.col("host_strength") * F.col("overall")) / (F.col("host_n") - 1 + F.col("host_strength"))
    return (F.col("good") - own + F.col("strength") * host) / (F.col("n") - 1 + F.col("strength"))


def evidence(model: QualityModel) -> Column:
    """The classifier's log-odds for a document."""
    return sum((w * F.get("measures", F.lit(i)) for i, w in enumerate(model.weights)), F.lit(model.intercept))


def judge_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5) -> DataFrame:
    """The documents with ``quality_score`` (a probability) and ``keep``.

    Null texts are judged as empty ones; documents without a host or path share one.
    Without labels of both kinds everything is kept, with a null score.  Other columns
    stay; those with the two names are replaced.
    """
    docs = docs.drop("quality_score", "keep")
    names = docs.columns
    sited = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), "doc_id", host.alias("host"), path.alias("path"), measured(F.col("text")).alias("measures"))
    model = fit_quality(sited, labels)
    if model is None:
        return docs.withColumns({"quality_score": F.lit(None).cast("double"), "keep": F.lit(True)})
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    sited = sited.select("doc", "host", "path", evidence(model).alias("evidence"))
    odds = log_odds(known_without(chance_of(F.col("evidence")))) + F.col("evidence") - log_odds(F.lit(model.prior))
    judged = sited.join(model.sites, same, "left").select("doc.*", chance_of(odds).alias("quality_score"))
    return judged.withColumn("keep", F.col("quality_score") >= least)
