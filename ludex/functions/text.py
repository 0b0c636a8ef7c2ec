"""Tokenisers for word counts and for lexicon scoring, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters or digits.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"
EDGE_NON_WORD = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def word_tokens(text: Column) -> Column:
    """Lower-cased words of ``text``: split at every run of non-letter, non-digit characters.

    '10/10' gives '10' twice, "isn't" gives 'isn' and 't', emoji vanish, empty pieces
    are dropped; accents are kept.
    """
    return F.filter(F.split(F.lower(text), NON_WORD_RUN), lambda t: t != "")


def lexicon_tokens(text: Column) -> Column:
    """Tokens for lexicon lookup, in text order.

    The text is split on white space; each piece is lower-cased and loses leading and
    trailing characters that are neither letters nor digits.  A piece made only of
    such characters (':)', an emoji) is kept whole.
    """
    pieces = F.filter(F.split(text, r"\s+"), lambda p: p != "")

    def normalise(piece: Column) -> Column:
        lowered = F.lower(piece)
        stripped = F.regexp_replace(lowered, EDGE_NON_WORD, "")
        return F.when(stripped == "", lowered).otherwise(stripped)

    return F.transform(pieces, normalise)


def compound_score(total: Column, alpha: float = 15.0) -> Column:
    """Normalise a valence sum into (-1, 1): ``s / sqrt(s*s + alpha)``."""
    return total / F.sqrt(total * total + F.lit(alpha))


def sentiment_class(review: Column, compound: Column, threshold: float = 0.05) -> Column:
    """0 negative, 1 neutral, 2 positive; an empty review is neutral."""
    return (
        F.when(review == "", F.lit(1))
        .when(compound >= threshold, F.lit(2))
        .when(compound <= -threshold, F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )
