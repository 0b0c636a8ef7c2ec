"""Both lexicon scorers against a plain-Python implementation of the scoring rules."""

import math
import re

import pytest

from ludex import jobs
from ludex.plans.sentiment import score_reviews
from ludex.tables import read_raw
from tests.conftest import data_dir

def strip_edges(piece: str) -> str:
    out = piece
    while out and not out[0].isalnum():
        out = out[1:]
    while out and not out[-1].isalnum():
        out = out[:-1]
    return out


def tokens(text: str) -> list[str]:
    out = []
    for piece in re.split(r"[ \t\n\x0b\f\r]+", text):
        if not piece:
            continue
        low = piece.lower()
        out.append(strip_edges(low) or low)
    return out


def score(text: str, lexicon: dict, adjust: bool) -> int:
    if text == "":
        return 1
    toks = tokens(text)
    total = 0.0
    for i, t in enumerate(toks):
        kind, v = lexicon.get(t, (None, 0.0))
        if kind != "valence":
            continue
        if adjust and v != 0:
            prev = lexicon.get(toks[i - 1]) if i >= 1 else None
            if prev and prev[0] == "booster":
                v = v + prev[1] if v > 0 else v - prev[1]
            for k in (1, 2, 3):
                if i - k >= 0 and lexicon.get(toks[i - k], (None,))[0] == "negation":
                    v = v * lexicon[toks[i - k]][1]
                    break
        total += v
    compound = total / math.sqrt(total * total + 15)
    return 2 if compound >= 0.05 else 0 if compound <= -0.05 else 1


@pytest.mark.parametrize("adjust", [False, True])
def test_scorer_matches_python_rules(spark, adjust):
    root = data_dir("sf0.01")
    lex_df = read_raw(spark, root, "sentiment_lexicon")
    lexicon = {r.token: (r.kind, r.valence) for r in lex_df.collect()}
    texts = [r.review for r in jobs.reviews(spark, root).select("review").collect()]
    keyed = spark.createDataFrame(
        [("u", None, i, True, t, 2015) for i, t in enumerate(texts)],
        "user_id string, posted date, item_id bigint, recommend boolean, review string, year_posted int",
    )
    got = {r.item_id: r.sentiment_analysis for r in score_reviews(keyed, lex_df, adjust=adjust).collect()}
    mismatches = [(t[:60], got[i]) for i, t in enumerate(texts) if score(t, lexicon, adjust) != got[i]]
    assert len(got) == len(texts)
    assert not mismatches, mismatches[:3]
