"""URL rules, and the language models' verdicts against a plain-Python version."""

import math
from collections import Counter
from urllib.parse import quote

from ludex.llm import jobs, url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_hosts_paths_and_rules(spark):
    # Made-up URLs.
    cases = {
        "http://Example.ORG/es/a?x#y": ("example.org", "/es/a", "example.org/es/", "block"),
        "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://a.example.org/fr/12": ("a.example.org", "/fr/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/1://b.org/": ("x.com", "/de/1://b.org/", "com/de/", "block"),
        "http://org": ("org", "", None, None),
        "no scheme": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.com?/fr/": ("É.com", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(got) == len(cases)
    for i, expected in enumerate(cases.values()):
        row = got[i]
        assert (row["host"], row.path, row.rule) == expected[:3]
        assert row.verdict == (expected[3] or row.verdict)
    assert url_filter.judge_urls(pages.limit(0), RULES).collect() == []


def test_verdicts_of_the_job_follow_its_rules(spark, tmp_path):
    # Made-up URLs, one for each rule.
    cases = {
        "http://a.org/x": "allow",
        "http://example.org/es/x": "block",
        "http://example.org/en/1x": "block",
        "http://example.org/en/2": "allow",
        "http://a.com/fr/x": "allow",
        "http://a.com/de/x": "block",
    }
    pages = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r.verdict for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(cases.values()))


def chance(text, i, texts):
    """Chance of the character at i by counts over texts, all in plain Python."""
    p = 1 / url_filter.LETTERS
    pad = url_filter.START * url_filter.ORDER
    for order in range(url_filter.ORDER + 1):
        at = i + url_filter.ORDER
        gram = (pad + text)[at - order : at + 1]
        seen = Counter()
        for other, n in texts.items():
            padded = pad + other
            for j in range(url_filter.ORDER, len(padded)):
                seen["all"] += n * (padded[j - order : j] == gram[:-1])
                seen["hit"] += n * (padded[j - order : j + 1] == gram)
        p = (seen["hit"] + url_filter.PRIOR * p) / (seen["all"] + url_filter.PRIOR)
    return p


def test_scores_equal_brute_force(spark):
    good = [f"http://shop{i}.com/fr/book{i % 3}" for i in range(8)]
    bad = [f"http://casino{i}.com/de/win{i % 3}" for i in range(8)]
    asked = ["http://shop9.net/book", "http://casino9.net/win", "http://casino9.net/win"]
    pages = spark.createDataFrame([*enumerate(good + good[:2] + bad + asked)], "page_id long, url string")
    got = [r for r in url_filter.judge_urls(pages, RULES).collect() if r.rule is None]
    assert sorted(r.verdict for r in got) == ["allow", "block", "block"]
    allow, block = (Counter(u.split("://")[1] for u in urls) for urls in (good + good[:2], bad))
    for row in got:
        text = row.host + row.path
        ratios = [math.log(chance(text, i, allow) / chance(text, i, block)) for i in range(len(text))]
        assert abs(row.score - sum(ratios) / len(text)) < 1e-9


def test_models_read_queries_and_urls_without_scheme(spark):
    # Made-up URLs that only their queries tell apart.
    good = [f"http://site{i}.com/fr/go?library-book{i % 3}" for i in range(8)]
    bad = [f"http://site{i}.com/de/go?casino-bonus{i % 3}#win" for i in range(8)]
    asked = {
        "http://forum.net/go?library-book": ("forum.net", "/go", "allow"),
        "http://forum.net/go?casino-bonus": ("forum.net", "/go", "block"),
        "http://forum.net/go#casino-bonus": ("forum.net", "/go", "block"),
        "forum.net/go?library-book": ("", "", "allow"),
        "forum.net/go?casino-bonus": ("", "", "block"),
        "casino-bonus?casino-bonus=://x": ("x", "", "block"),
    }
    pages = spark.createDataFrame([(u,) for u in [*good, *bad, *asked]], "url string")
    rows = [r for r in url_filter.judge_urls(pages, RULES).collect() if r.rule is None]
    assert {r.url: (r["host"], r.path, r.verdict) for r in rows} == asked
    scores = {r.url: r.score for r in rows}
    assert scores["forum.net/go?casino-bonus"] == scores["http://forum.net/go?casino-bonus"]


def test_letters_beyond_ascii_are_told_apart(spark):
    # Made-up URLs of equal shape: two Cyrillic words, and an emoji.
    good = [f"http://site{i}.com/fr/книга{i % 3}" for i in range(8)]
    bad = [f"http://site{i}.com/de/казно{i % 3}" for i in range(8)]
    asked = {"http://forum.net/книга": "allow", "http://forum.net/казно": "block"}
    odd = ["http://forum.net/😀é +%", "http://forum.net/" + quote("😀é") + " +%"]
    encoded = ["http://forum.net/" + quote(u.rpartition("/")[2]) for u in asked]
    pages = spark.createDataFrame([(u,) for u in [*good, *bad, *asked, *encoded, *odd]], "url string")
    rows = {r.url: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert {u: rows[u].verdict for u in asked} == asked
    for raw, same in zip([*asked, odd[0]], [*encoded, odd[1]]):
        assert rows[raw].score == rows[same].score
