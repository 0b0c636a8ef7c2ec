"""The recommendation model on made-up reviews."""

import os

from ludex.plans.text_model import predict_newest_year
from ludex.session import new_output_dir, path_exists
from ludex.tables import CLEAN_REVIEWS_COLUMNS

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEAN_REVIEWS_COLUMNS)


def test_newest_year_from_earlier_ones(spark):
    good, bad = ["muy divertido", "great fun", "divertida historia"], ["aburrido", "boring and broken", "muy aburrida"]
    old = [("u", None, i, text in good, text, 2013 + i % 2) for i in range(10) for text in good + bad]
    new = [("v", None, i, True, text, 2015) for i, text in enumerate(["divertidos", "aburridos", "", "  ", "divertidos"])]
    out = os.path.join(new_output_dir(spark, "text_model_test"), "model")
    got = {r.item_id: r.probability for r in predict_newest_year(spark.createDataFrame(old + new, SCHEMA), out).collect()}
    assert got[0] == got[4] > 0.5 > got[1] and got[2] == got[3]
    assert all(0 <= p <= 1 for p in got.values()) and path_exists(spark, out)
    alone = predict_newest_year(spark.createDataFrame(new, SCHEMA), out).collect()
    assert len(alone) == 5 and {r.probability for r in alone} == {None}
    agreed = predict_newest_year(spark.createDataFrame([o for o in old if o[3]] + new, SCHEMA), out).collect()
    assert {r.probability for r in agreed} == {31 / 32}
