"""Similar texts, test items and quality, against brute force and held-out labels."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ludex.llm import decontaminate, near_duplicates, quality
from ludex.llm.components import components
from ludex.llm.decontaminate import find_leaks, without_leaks
from ludex.llm.shingles import number_of, words
from tests.conftest import data_dir


def sets(text):
    w = words((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: groups of near copies, exact copies, a common passage, odd rows."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(30))
    out = ["", None, "four words are here", "a b c d e", "Four words, are here!", "...", "two words"]
    for group in range(12):
        base = [word() for _ in range(120)]
        for _ in range(group + 1):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(120)] = word()
            out.append(" ".join(copy) + (" " + passage if group % 3 == 0 else ""))
    return out + out[13:23] + [out[33].upper() + "!"] + [" ".join(word() for _ in range(30_000))]


def test_links_and_classes(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)  # groups are cut into blocks here too
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in near_duplicates.similar_documents(docs).collect()}
    distinct = {t or "": sets(t) for t in texts}
    links = {t: {u for u, other in distinct.items() if u != t and own and len(own & other) >= 0.8 * len(own | other)} for t, own in distinct.items()}
    for i, text in enumerate(texts):
        reached, new = set(), {text or ""}
        while new:
            reached |= new
            new = {u for t in new for u in links[t]} - reached
        expected = min(j for j, t in enumerate(texts) if (t or "") in reached)
        copies = sum((t or "") == (text or "") for t in texts)
        assert (got[i].class_id, got[i].links, got[i].copies) == (expected, len(links[text or ""]), copies)
    kept = [r.doc_id for r in near_duplicates.one_of_each(docs.union(docs.limit(9))).collect()]
    assert sorted(kept) == sorted({r.class_id for r in got.values()})
    assert near_duplicates.similar_documents(docs.limit(0)).collect() == []


def test_candidates_on_every_shared_prefix(spark):
    # Texts 10 and 30 agree; 5 opens their shortest prefix, and 20 stands between them.
    rest = 1 << 42
    rows = [(5, [0x5555555555555555] * 2, 0, 1, 0), (10, [0, 0], 0, 1, rest), (20, [-1, -1], 0, 1, rest), (30, [0, 0], 0, 1, rest)]
    signed = spark.createDataFrame(rows, "node long, sketch array<long>, tree int, prefix long, rest long")
    assert [(r.a, r.b) for r in near_duplicates.candidate_links(signed, 0.8).collect()] == [(30, 10)]


def test_links_of_nearly_equal_texts_only(spark):
    base = [f"word{i}" for i in range(400)]
    texts = [" ".join(base), " ".join([*base[:-1], "other"]), " ".join([*base[:320], *(f"new{i}" for i in range(80))])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.links for r in near_duplicates.similar_documents(docs, 0.95).collect()} == {0: 1, 1: 1, 2: 0}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_leaks_equal_brute_force(spark, texts):
    pick = random.Random(5)
    long = texts[-1].split()
    items = [" ".join(long[s : s + n]) for s, n in ((0, 5), (29_950, 50), (7_777, 40), (500, 200))]
    changed = items[2].split()
    changed[0] = "other"
    items += [" ".join(changed), "a b c d e", "four words are here", "", None, " ".join(pick.sample(long, 40)), texts[12]]
    items += [long[4_000], " ".join(long[8:11]).upper(), "words are there", "?!"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, item_id int, leaked int")
    tests = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_leaks(docs, tests).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            sought, run = sets(item), words((item or "").lower())
            if 0 < len(run) < 5:
                held = words((text or "").lower())
                share = float(any(held[j : j + len(run)] == run for j in range(len(held))))
            else:
                share = len(sought & sets(text)) / max(1, len(sought))
            if share >= 0.8:
                expected[d, i] = share
    assert got == pytest.approx(expected)
    leaked = {d for d, _ in expected}
    assert {r.doc_id for r in without_leaks(docs, tests).collect()} == set(range(len(texts))) - leaked
    assert without_leaks(docs, tests.limit(0)).count() == len(texts)


def test_rare_words_are_hashed_without_being_remembered():
    remembered = len(number_of)
    first, other = (decontaminate.shingles(text) for text in ("Zyx wvu tsr, qpo nml kji", "zyx WVU tsr qpo nml ihg"))
    assert first[0] == other[0] and first[1] != other[1]
    assert len(number_of) == remembered


def test_quality_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    judged = quality.judge_quality(docs, labels.where(~held), F.col("source"), F.col("lang"))
    rows = judged.join(labels.where(held), "doc_id").select("keep", "quality").collect()
    good, bad = ([r.keep for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.15


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "", None, "x"), (None, None, "h", "x"), (3, "A " * 50_000, "h", "x")], "doc_id long, text string, host string, keep string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (None, 1), (9, None)], "doc_id long, quality int")
    judge = lambda d, l: quality.judge_quality(d, l, F.col("host"), F.lit(None).cast("string"))
    assert {r.keep for r in judge(docs, labels).collect()} <= {True, False}
    assert [r.keep for r in judge(docs, labels.limit(0)).collect()] == [True] * 3
    assert judge(docs.limit(0), labels).collect() == []


def test_small_sites_are_drawn_to_their_parent(spark):
    sites = spark.createDataFrame([("big", 900.0, 1000), ("bad", 100.0, 1000), ("new", 0.0, 1)], "host string, good double, n long")
    got = {r["host"]: r.posterior for r in quality.shrunk(sites, 0.5).collect()}
    assert abs(got["big"] - 0.9) < 0.01 and abs(got["bad"] - 0.1) < 0.01 and 0.2 < got["new"] < 0.5


def test_score_equals_plain_python(spark):
    # Made-up sites: one good, one mixed with a bad path, one with a single document.
    sites = [("good", "a", 6, 0), ("mixed", "a", 3, 1), ("mixed", "b", 1, 4), ("new", "a", 1, 0)]
    odds = [(host, path, o) for host, path, good, bad in sites for o in [2.0 - i / 9 for i in range(good)] + [-1.5 - i / 7 for i in range(bad)]]
    judged = spark.createDataFrame(odds, "host string, path string, evidence double")
    counts = quality.site_counts(judged)
    row = counts.first()
    weight = {r.of_host + r.of_path: (r.strength, r.host_strength) for r in counts.collect()}
    same = (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path"))
    got = judged.join(counts, same).select("host", "path", "evidence", quality.known_without(quality.chance_of(F.col("evidence"))).alias("known")).collect()
    chance = lambda o: 1 / (1 + math.exp(-o))
    overall = sum(chance(o) for *_, o in odds) / len(odds)
    assert row.overall == pytest.approx(overall) and len(got) == len(odds)
    for r in got:
        rest = [*odds]
        rest.remove((r.host, r.path, r.evidence))  # the document itself does not count
        on_host = [chance(o) for h, _, o in rest if h == r.host]
        on_path = [chance(o) for h, p, o in rest if (h, p) == (r.host, r.path)]
        by_path, by_host = weight[r.host + r.path]
        host = (sum(on_host) + by_host * overall) / (len(on_host) + by_host)
        assert r.known == pytest.approx((sum(on_path) + by_path * host) / (len(on_path) + by_path))
