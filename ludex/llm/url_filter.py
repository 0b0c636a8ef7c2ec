"""URL filter: host and path rules, and a character language model for all other URLs.

Two smoothed variable-order Markov models are counted from the URLs that rules accept and
reject.  A URL without a rule is judged by the difference of its log-likelihoods under
both, divided by its length.  The border between the verdicts is calibrated on URLs whose
own half of the data was left out of the counts.

The models are tables, not driver objects: a row for each string of ``ORDER + 1``
characters seen in a URL, so they may grow with the crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored

ORDER = 4  # characters of context
PRIOR = 2.0  # weight of the next shorter context, in observations
LETTERS = 128  # characters that the models tell apart
START = "\u0002"

#: Which rules' halves each model counts: all for verdicts, one half to judge the other.
MODELS = {"all": (0, 1), "first": (1,), "second": (0,)}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def in_ascii(text: Column) -> Column:
    """The text with each character beyond ASCII as its percent-encoded UTF-8 bytes."""
    letters = F.transform(F.split(text, ""), lambda c: F.when(F.ascii(c) > 127, F.url_encode(c)).otherwise(c))
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.array_join(letters, "")).otherwise(text)


def text_of(url: Column) -> Column:
    """What the models read: all of a URL after its scheme, or the whole string if it has none.

    The host's A-Z are lower-cased; null is empty.  The text is ASCII, which bounds the
    number of letter pairs.
    """
    after_host = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    text = F.when(url.rlike(r"^[^:/?#]*://"), F.concat(split_url(url)[0], after_host)).otherwise(url)
    return in_ascii(F.coalesce(text, F.lit("")))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``host/path`` rules that fits the URL, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = (host == site) | host.endswith("." + site)
        out = F.when(fits & path.startswith(slash + start), F.lit(rule)).otherwise(out)
    return out


def letters_in_context(text: Column) -> Column:
    """array<string>: each character of the text after its ``ORDER`` predecessors."""
    padded = F.concat(F.lit(START * ORDER), text)
    return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.substring(padded, i, ORDER + 1))


def smoothed(grams: DataFrame, length: int) -> DataFrame:
    """Adds each last letter's likelihoods after ``length`` others, by verdict and model.

    They are smoothed towards those after one letter fewer, which ``grams`` must hold
    already unless ``length`` is 0.
    """
    context = [f"letter{i}" for i in range(ORDER - length, ORDER)]

    def count(verdict: str, halves: tuple[int, ...], same: list[str]) -> Column:
        return sum(F.sum(f"{verdict}{half}").over(Window.partitionBy(*same)) for half in halves)

    chances = {}
    for model, halves in MODELS.items():
        for verdict in ("allow", "block"):
            name = f"{verdict}_{model}"
            before = F.col(name) if length else F.lit(1 / LETTERS)
            seen = count(verdict, halves, [*context, f"letter{ORDER}"])
            chances[name] = (seen + PRIOR * before) / (count(verdict, halves, context) + PRIOR)
    return grams.withColumns(chances)


def counted(grams: DataFrame) -> DataFrame:
    """For each string in context: log-likelihood ratio of its last character, by model.

    Contexts of no and of one letter need the counts of letter pairs only, a table of at
    most ``LETTERS`` squared rows.  All longer ones share their last two letters, so one
    shuffle by these serves them all.
    """
    grams = grams.withColumns({f"letter{i}": F.substring("gram", i + 1, 1) for i in range(ORDER + 1)})
    last = [f"letter{ORDER - 1}", f"letter{ORDER}"]
    pairs = grams.groupBy(last).agg(*[F.sum(f"{v}{half}").alias(f"{v}{half}") for v in ("allow", "block") for half in (0, 1)])
    pairs = smoothed(smoothed(pairs.coalesce(1), 0), 1)
    pairs = pairs.select(*last, *[f"{v}_{m}" for v in ("allow", "block") for m in MODELS])
    grams = grams.join(F.broadcast(pairs), last).repartition(f"letter{ORDER - 2}", f"letter{ORDER - 1}")
    for length in range(2, ORDER + 1):
        grams = smoothed(grams, length)
    return grams.select("gram", *[F.log(F.col(f"allow_{m}") / F.col(f"block_{m}")).alias(m) for m in MODELS])


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The pages with host, path, rule, the model's score and the verdict.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  URLs that no rule fits are
    allowed if their score reaches the calibrated border, or if there is nothing to judge
    by: no text, or no URL that a rule accepts or none that one rejects.  Columns of the
    input with a name that this adds are replaced.  Repeated URLs are scored once.
    """
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    text = text_of(F.col("url"))
    by_rule = F.try_element_at(ruled, F.col("rule"))
    urls = pages.select(text.alias("url_text"), by_rule.alias("by_rule")).where("url_text != ''")
    urls = urls.groupBy("url_text", "by_rule").agg(F.count("*").alias("n"))
    # URLs that differ only in their query share a half, so that none is judged by the others.
    page = F.regexp_extract("url_text", "^[^?#]*", 0)
    urls = urls.withColumn("half", F.pmod(F.xxhash64(page), F.lit(2)))
    urls = stored(urls, "url_texts")

    spread = urls.withColumn("gram", F.explode(letters_in_context(F.col("url_text"))))
    use = {f"{v}{h}": F.when((F.col("by_rule") == v) & (F.col("half") == h), F.col("n")) for v in ("allow", "block") for h in (0, 1)}
    grams = spread.groupBy("gram").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in use.items()])
    ratios = stored(counted(stored(grams, "url_grams")), "url_model")

    scores = spread.join(ratios, "gram").groupBy("url_text", "by_rule", "half")
    scores = scores.agg(F.avg("all").alias("score"), F.avg("first").alias("first"), F.avg("second").alias("second"))
    scores = stored(scores, "url_scores")
    left_out = F.when(F.col("half") == 0, F.col("first")).otherwise(F.col("second"))
    sides = scores.where("by_rule is not null").groupBy("by_rule").agg(F.avg(left_out), F.stddev_pop(left_out))
    sides = {r[0]: (r[1], r[2]) for r in sides.collect()}  # two rows
    border = float("-inf")
    if len(sides) == 2:
        (high, high_dev), (low, low_dev) = sides["allow"], sides["block"]
        spread_both = high_dev + low_dev
        border = (high * low_dev + low * high_dev) / spread_both if spread_both else (high + low) / 2

    scores = scores.where("by_rule is null").select(F.col("url_text"), "score")
    judged = pages.drop("score", "url_text").withColumn("url_text", F.when(F.col("rule").isNull(), text))
    judged = judged.join(scores, "url_text", "left").drop("url_text")
    verdict = F.when(F.col("score") < border, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(F.try_element_at(ruled, F.col("rule")), verdict))
