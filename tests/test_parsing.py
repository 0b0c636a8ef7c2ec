"""Column functions on hand-made odd values."""

import datetime

import pytest
from pyspark.sql import functions as F

from ludex.functions.parsing import blank_to_null, digits_to_bigint, iso_date_year, parse_posted_date, plain_decimal
from ludex.functions.text import lexicon_tokens, sentiment_class, word_tokens


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_posted_dates(spark):
    values = [
        "Posted November 5, 2011.",
        "Posted november 5, 2011.",
        "Posted NOVEMBER 05, 2011",
        "Posted July 3.",
        "Posted Nov 5, 2011.",
        "Posted February 30, 2011.",
        "posted November 5, 2011.",
        "Posted November 5, 2011...",
        None,
    ]
    got = one_column(spark, values, parse_posted_date)
    d = datetime.date(2011, 11, 5)
    assert got == [d, d, d, None, None, None, None, d, None]


def test_numbers_and_years(spark):
    assert one_column(spark, ["123", "", "12a", "-5", None, "99999999999999999999"], digits_to_bigint) == [
        123, None, None, None, None, None,
    ]
    assert one_column(spark, ["4.99", "0", "0.00", "Free To Play", "Starting at $449.00", None], plain_decimal) == [
        4.99, 0.0, 0.0, None, None, None,
    ]
    assert one_column(spark, ["2014-02-28", "2014-02-30", "Mar 2017", "TBA", None], iso_date_year) == [
        2014, None, None, None, None,
    ]
    assert one_column(spark, ["", "   ", "Acme ", None], blank_to_null) == [None, None, "Acme ", None]


def test_word_tokens(spark):
    got = one_column(spark, ["Isn't 10/10 Ça va? \U0001F600 ok_go", ""], word_tokens)
    assert got == [["isn", "t", "10", "10", "ça", "va", "ok", "go"], []]


def test_lexicon_tokens_keep_symbol_pieces(spark):
    got = one_column(spark, ["  GREAT!!  :)  \tbad...\n10/10 \U0001F600"], lexicon_tokens)
    assert got == [["great", ":)", "bad", "10/10", "\U0001F600"]]


@pytest.mark.parametrize(
    "review, compound, expected",
    [("x", 0.05, 2), ("x", -0.05, 0), ("x", 0.0499, 1), ("", 0.9, 1)],
)
def test_sentiment_class(spark, review, compound, expected):
    df = spark.createDataFrame([(review, compound)], "r string, c double")
    assert df.select(sentiment_class(F.col("r"), F.col("c"))).first()[0] == expected
