"""What is being played when, from the playtime gained between fetches of one profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.parsing import digits_to_bigint


def neighbouring_fetches(fetches: DataFrame) -> DataFrame:
    """Each distinct (user_id, crawled_at) with the user's fetch ``before`` and ``after`` it.

    A monitored account can hold a large part of all fetches, so no window spans a whole
    account's fetches: they are put in order within each hour, and the hours of an account,
    of which there are few, are put in order by themselves.
    """
    timed = fetches.select("user_id", "crawled_at").distinct().withColumn("hour", F.date_trunc("hour", "crawled_at"))
    of_user = Window.partitionBy("user_id").orderBy("hour")
    hours = timed.groupBy("user_id", "hour").agg(F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last"))
    hours = hours.select("user_id", "hour", F.lag("last").over(of_user).alias("last_before"), F.lead("first").over(of_user).alias("first_after"))
    of_hour = Window.partitionBy("user_id", "hour").orderBy("crawled_at")
    return timed.join(hours, ["user_id", "hour"]).select(
        "user_id",
        "crawled_at",
        F.coalesce(F.lag("crawled_at").over(of_hour), "last_before").alias("before"),
        F.coalesce(F.lead("crawled_at").over(of_hour), "first_after").alias("after"),
    )


def monthly_item_activity(user_library: DataFrame) -> DataFrame:
    """Minutes gained and players per item and month: item_id, month, minutes, n_players.

    Each fetch is compared with the same user's fetch before it; a first fetch only serves
    as a start, and an item not listed before starts at 0.  Gains count for the month of
    the later fetch.  Every playtime is sent to its own fetch and to the next one, where one
    aggregate by user, fetch and item brings the two together.
    """
    held = user_library.where(F.size("items") > 0).select("user_id", "crawled_at", "items")
    linked = held.join(neighbouring_fetches(held), ["user_id", "crawled_at"])
    played = linked.select("user_id", "crawled_at", "before", "after", F.explode("items").alias("i")).select(
        "user_id", "crawled_at", "before", "after", digits_to_bigint(F.col("i.item_id")).alias("item_id"), F.coalesce("i.playtime_forever", F.lit(0)).alias("playtime")
    )
    none = F.lit(None).cast("bigint")
    now = F.struct(F.col("crawled_at").alias("at"), F.when(F.col("before").isNotNull(), F.col("playtime")).alias("now"), none.alias("start"))
    later = F.struct(F.col("after").alias("at"), none.alias("now"), F.col("playtime").alias("start"))
    sent = played.where("item_id is not null").select("user_id", "item_id", F.explode(F.array(now, later)).alias("to"))
    gains = (
        sent.where("to.at is not null")
        .groupBy("user_id", "item_id", "to.at")
        .agg((F.max("to.now") - F.coalesce(F.max("to.start"), F.lit(0))).alias("gain"))
        .where("gain > 0")
    )
    month = F.trunc("at", "month").alias("month")
    by_user = gains.groupBy("item_id", month, "user_id").agg(F.sum("gain").alias("gain"))
    return by_user.groupBy("item_id", "month").agg(F.sum("gain").alias("minutes"), F.count(F.lit(1)).alias("n_players"))
