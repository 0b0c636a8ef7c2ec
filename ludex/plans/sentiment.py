"""Lexicon sentiment scoring of review texts into classes 0 (negative), 1, 2 (positive).

The lexicon (a few hundred tokens) is turned into one ``token -> (kind, valence)`` map
literal that travels with the tasks; each review is then scored inside
its own row with array functions.  Nothing is exploded or shuffled, so scoring is a
narrow map over the reviews however long the texts are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ludex.functions.text import compound_score, lexicon_tokens, sentiment_class

ENTRIES_PER_BUCKET = 4
LEXICON_ENTRY_MAP = "map<string,struct<kind:string,valence:double>>"


def lexicon_map(lexicon: DataFrame) -> Column:
    """Scalar lexicon lookup table: an array of small ``token -> (kind, valence)`` maps.

    Spark map lookups scan their keys, so one big map would cost a scan of the whole
    lexicon per token.  Entries are spread over buckets by ``hash(token)`` and a
    lookup scans one bucket of about :data:`ENTRIES_PER_BUCKET` keys.  The table is
    built by Spark and reaches the tasks as one scalar subquery result, whose size
    Spark's own result limit bounds.
    """
    n_buckets = max(1, lexicon.count() // ENTRIES_PER_BUCKET)
    entry = F.struct("kind", F.col("valence").cast("double").alias("valence"))
    per_bucket = lexicon.groupBy(F.pmod(F.hash("token"), F.lit(n_buckets)).alias("b")).agg(
        F.map_from_entries(F.collect_list(F.struct("token", entry))).alias("m")
    )
    by_bucket = F.map_from_entries(F.collect_list(F.struct("b", "m")))
    empty = F.create_map().cast(LEXICON_ENTRY_MAP)
    return per_bucket.agg(
        F.transform(
            F.sequence(F.lit(0), F.lit(n_buckets - 1)),
            lambda i: F.coalesce(F.try_element_at(by_bucket, i), empty),
        )
    ).scalar()


def _lookup(lex: Column, token: Column) -> Column:
    key = F.coalesce(token, F.lit(""))
    bucket = F.get(lex, F.pmod(F.hash(key), F.size(lex)))
    return F.try_element_at(bucket, key)


def _valence(entry: Column) -> Column:
    return F.when(entry["kind"] == "valence", entry["valence"]).otherwise(F.lit(0.0))


def plain_valence_sum(tokens: Column, lex: Column) -> Column:
    """Sum of the valences of all 'valence' tokens, in text order."""
    return F.aggregate(
        tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(_valence(_lookup(lex, t)), F.lit(0.0))
    )


def adjusted_valence_sum(tokens: Column, lex: Column) -> Column:
    """Valence sum where a booster right before a word and a negation up to three tokens
    before it change the word's weight."""

    def adjusted(t: Column, i: Column) -> Column:
        entry = _lookup(lex, t)
        v = F.coalesce(_valence(entry), F.lit(0.0))
        before = [_lookup(lex, F.get(tokens, i - k)) for k in (1, 2, 3)]
        boost = F.when(before[0]["kind"] == "booster", before[0]["valence"]).otherwise(F.lit(0.0))
        boosted = F.when(v > 0, v + boost).when(v < 0, v - boost).otherwise(v)
        negation = F.coalesce(
            *[F.when(b["kind"] == "negation", b["valence"]) for b in before], F.lit(1.0)
        )
        return F.when(v != 0, boosted * negation).otherwise(F.lit(0.0))

    return F.aggregate(F.transform(tokens, adjusted), F.lit(0.0), lambda acc, x: acc + x)


def score_reviews(
    clean_reviews: DataFrame, lexicon: DataFrame, adjust: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replace each clean review's text with its sentiment class (rows may then repeat).

    Columns named in ``keep`` stay besides the usual ones.

    The lexicon travels with the tasks and each review is scored in its row.
    """
    # The table is projected as a column first (subqueries may not sit inside lambdas);
    # tokens and the sum are separate projections too: both are read several times
    # below, and Spark keeps a reused, costly projection instead of inlining it per use.
    tokenised = clean_reviews.withColumn("__lex", lexicon_map(lexicon)).withColumn(
        "__tokens", lexicon_tokens(F.col("review"))
    )
    lex = F.col("__lex")
    summed = tokenised.withColumn(
        "__sum",
        adjusted_valence_sum(F.col("__tokens"), lex) if adjust else plain_valence_sum(F.col("__tokens"), lex),
    )
    return _classified(summed, keep)


def _classified(summed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return summed.select(
        "user_id",
        "posted",
        "item_id",
        "recommend",
        "year_posted",
        sentiment_class(F.col("review"), compound_score(F.col("__sum"))).alias("sentiment_analysis"),
        *keep,
    )


def score_reviews_with(clean_reviews: DataFrame, scorer) -> DataFrame:
    """Score clean reviews with a caller's compound scorer instead of the lexicon.

    ``scorer`` maps a pandas Series of review texts to a Series of compound scores in
    [-1, 1]; it runs as an Arrow-batched pandas UDF, and the classes follow the same
    thresholds as :func:`score_reviews`.
    """
    @pandas_udf("double")
    def compound(texts: pd.Series) -> pd.Series:
        return scorer(texts.fillna("")).astype("float64")

    return clean_reviews.select(
        "user_id",
        "posted",
        "item_id",
        "recommend",
        "year_posted",
        sentiment_class(F.col("review"), compound(F.col("review"))).alias("sentiment_analysis"),
    )
