"""How filters interact: what each removes at every step of every order of applying them.

A document is described by its mask, the set of filters that it fails.  It is removed by
the first of them, so within the lexicographic list of all orders each step at which it
can go covers whole intervals: the orders that share a prefix of passed filters and then
name a failed one.  Counts are added where an interval starts and taken off where it ends;
running totals over the ranks then give every order's removals at once, however many
documents there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the letters and signs
MARKUP = "[#$%&*|]"
WEIGHTS = ("n", "good", "toxic")


def prefix_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank after the last) for every mask and removal step.

    A prefix of k filters starts a block of (n - k)! orders; its Lehmer digits, the places
    of its filters among those not named before, give the block's first rank.
    """
    n, out = len(filters), []
    for step in range(1, n + 1):
        for prefix in permutations(range(n), step):
            first = sum(sum(later < p for later in set(range(n)) - set(prefix[:i])) * factorial(n - 1 - i) for i, p in enumerate(prefix))
            free = [f for f in range(n) if f not in prefix]
            for others in range(1 << len(free)):  # filters named later may fail it or not
                mask = 1 << prefix[-1] | sum(1 << f for i, f in enumerate(free) if others >> i & 1)
                out.append((mask, step, first, first + factorial(n - step)))
    return out


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """Totals for each part, order and step from rows of (part, mask, n, good, toxic).

    ``filters`` names each filter by a letter, in ascending order; bit i of ``mask`` says
    that the i-th one fails.  Returns part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost and shapley, zeros included.
    """
    spark, count = masks.sparkSession, len(filters)
    masks = stored(masks.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in WEIGHTS)), "filter_masks")
    orders = ["".join(order) for order in permutations(filters)]

    # Each part's totals, and how many documents fail each filter, alone or with others.
    failing = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(count)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(count)]
    parts = masks.groupBy("part").agg(F.sum("n").alias("total"), F.array(*failing).alias("failing"), F.array(*alone).alias("alone"))
    cells = parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("rank", "filter_order"))
    cells = cells.select("*", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("step"))

    intervals = spark.createDataFrame(prefix_intervals(filters), "mask int, step int, start int, stop int")
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign"))))
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("end"), *WEIGHTS)  # a fixed few rows for each mask
    changes = changes.groupBy("part", "step", "end.rank").agg(*(F.sum(F.col(c) * F.col("end.sign")).alias(c) for c in WEIGHTS))

    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = cells.join(changes, ["part", "step", "rank"], "left")
    removed = removed.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in WEIGHTS})
    filter_at = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    removed = removed.withColumn("filter", filter_at)
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone).alias("kept"),
        F.col("n").alias("removed"),
        (F.get("failing", F.col("filter")) - F.col("n")).alias("redundant"),
        F.get("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_failures(text: Column) -> Column:
    """Bits of the filters on a text alone: too short, repetitive, shouting, markup."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals > MOST_CAPITALS * F.length(text),
        text.rlike(MARKUP),
    ]
    return reduce(Column.bitwiseOR, (F.when(fail, F.lit(1 << i)).otherwise(F.lit(0)) for i, fail in enumerate(fails)))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over whole documents, for each ``source`` as a part.

    The filters: A under 50 words, B under 65% distinct words, C over 5% capitals, D any of
    ``#$%&*|``, E the text of a document with a smaller id.  Null texts count as empty, a
    null source as an empty name.  Repeated rows all count; rows without an id are copies
    of no other and no other's original.  Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    lost = labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.max(F.col(c).eqNullSafe(1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    # Texts stay where they are: only their digests are compared.
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), text_failures(text).alias("fails"))
    judged = stored(judged, "judged_texts")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined on digest and id together, so copies of one text are spread over all tasks.
    judged = judged.join(first, ["digest", "doc_id"], "left").join(lost, "doc_id", "left")
    copied = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.lit(16)).otherwise(F.lit(0))
    masks = judged.groupBy("part", F.col("fails").bitwiseOR(copied).alias("mask"))
    return audit(masks.agg(F.count("*").alias("n"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in WEIGHTS[1:])), "ABCDE")
