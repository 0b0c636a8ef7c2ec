"""The filter audit against applying every order to every document."""

import random
import re
from itertools import permutations

import pytest

from ludex.llm.filter_audit import audit_documents, prefix_intervals


@pytest.fixture(scope="module")
def rows():
    """Made-up documents around the limits of each filter, with copies and odd rows."""
    pick = random.Random(8)
    out = [(1, None, None), (2, "", "x"), (3, " \t\n", None), (4, "A" * 300_000, "x"), (5, "w " * 60, ""), (None, "same", "x")]
    for i in range(6, 90):
        words = [pick.choice(["one", "two", "Three", "a b", "é", "#"]) + str(pick.randrange(60)) * pick.randrange(2) for _ in range(pick.randint(45, 70))]
        out.append((i, pick.choice([" ", "\x0b", "  "]).join(words), pick.choice(["x", "y", None])))
    return out + [(200 + i, out[3 * i][1], "y") for i in range(20)] + [out[9], out[9], (7_000, "same", "x")]


def failed(row, rows):
    i, text, _ = row
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    fails = ""
    fails += "A" * (len(words) < 50)
    fails += "B" * (100 * len(set(words)) < 65 * len(words))
    fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text))
    fails += "D" * bool(re.search("[#$%&*|]", text))
    fails += "E" * any(i is not None and j is not None and j < i and (other or "") == text for j, other, _ in rows)
    return fails


def test_equals_applying_every_order(spark, rows):
    pick = random.Random(9)
    labels = [(r[0], pick.choice([0, 1, None]), pick.choice([0, 1])) for r in rows[:60] if r[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    got = audit_documents(docs, spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")).collect()
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts = {}
    for row in rows:
        parts.setdefault(row[2] or "", []).append((row[0], failed(row, rows)))
    expected, shapley = {}, {}
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if f in fails]
                left = [d for d in left if f not in d[1]]
                failing = sum(f in fails for _, fails in docs)
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(fails == f for _, fails in docs), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)
                )
    assert len(got) == len(expected) == 3 * 120 * 5
    for r in got:
        key = r.part, r.filter_order, r.step
        assert tuple(r)[3:9] == expected[key], key
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_intervals_cover_each_order_once():
    for mask in range(1, 8):
        covered = [rank for m, _, start, stop in prefix_intervals("ABC") if m == mask for rank in range(start, stop)]
        assert sorted(covered) == list(range(6))
