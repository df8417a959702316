"""The strongest links between items that the same users met together, without pairing all of them.

A visit is what one user met at one time; all its items are linked, so a user who
met thousands links millions of pairs.  Few of these can be among the strongest:

1. Every item is linked to the most popular items of its visits and to those with
   the smallest ids.  The weakest of an item's best such links is a limit ``(t, id)``
   that a link has to reach: more than ``t`` users, or ``t`` and no larger id.
2. A link of more than ``t`` users has one outside any ``t`` users.  So the ``t`` users
   who met most along with the item are left out, and the visits of the others name
   the candidates.  A link of just those ``t`` is in the visits of the one who met least
   of them.  If ``t`` is 1, the smallest ids of that visit are known from step 1.
3. The users of the candidates are counted in full, from the item that fewer users met.
   In each of its visits it is compared with its candidates or with the other items of
   the visit, whichever are fewer: a popular item has many candidates, most visits are short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import rank_in_window
from trendlens.session import stored


def candidates(met: DataFrame, top: int, paired_items: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """The items of visits that link any, and the pairs ``item_id, other_id`` that can be among an item's first ``top``.

    The items come with ``size``, the items of the visit, and ``fans``, the users who met the item.  Of a pair,
    ``item_id`` is the item with fewer fans, or of as many the one with the smaller id.
    A task looks for the candidates of about ``paired_items`` items of a visit.
    """
    visit = ["user_id", "hour"]
    together = stored(met.withColumn("size", F.count("*").over(Window.partitionBy(*visit))).where("size > 1"), "together")
    # Written files understate their size, so joins of what grows with the items say that it must not be broadcast.
    popular = stored(together.groupBy("item_id").agg(F.count_distinct("user_id").alias("fans")), "fans").hint("merge")
    by_id = Window.partitionBy(*visit).orderBy("item_id")
    by_fans = Window.partitionBy(*visit).orderBy(F.col("fans").desc(), "item_id")
    met_with = F.sum("size").over(Window.partitionBy("item_id", "user_id"))
    rows = stored(together.join(popular, "item_id").withColumns({
        "leads": (F.row_number().over(by_id) <= top + 1) | (F.row_number().over(by_fans) <= 2 * (top + 1))})
        .withColumns({"reach": met_with, "once": F.min("hour").over(Window.partitionBy("item_id", "user_id")) == F.col("hour")}),
        "visits")
    others = rows.select(*visit, F.col("item_id").alias("other_id"), "leads")

    shown = (rows.join(others.where("leads"), visit).where("item_id <> other_id")
             .select("item_id", "other_id", "user_id").distinct().groupBy("item_id", "other_id").agg(F.count("*").alias("t")))
    best = stored(rank_in_window(shown, ["item_id"], [F.col("t").desc(), F.col("other_id").asc()], top), "best-shown")
    limits = best.where(F.col("row_num") == top).select("item_id", "t", F.col("other_id").alias("last_id"))

    # Users with the same reach are left out together, so a popular item is a few rows here.
    reaches = rows.where("once").groupBy("item_id", "reach").agg(F.count("*").alias("n")).join(limits, "item_id")
    upto = F.sum("n").over(Window.partitionBy("item_id").orderBy(F.col("reach").desc()))
    left_out = reaches.withColumn("left_out", upto).where("left_out <= t").groupBy("item_id").agg(
        F.min("reach").alias("least"), F.max("left_out").alias("left_out"))
    limits = limits.join(left_out, "item_id", "left")
    parts = F.ceil(F.col("size") / paired_items)
    asking = rows.select(*visit, "item_id", "fans", "reach", F.pmod(F.xxhash64("item_id"), parts).alias("part")).join(limits, "item_id", "left").withColumn(
        "any", F.col("least").isNull() | (F.col("reach") < F.col("least"))).where(
        "any OR (reach = least AND left_out = t AND t > 1)")
    reaches_limit = F.col("t").isNull() | (F.col("any") & (F.col("other_fans") > F.col("t"))) | (
        (F.col("other_fans") >= F.col("t")) & (F.col("other_id") <= F.col("last_id")))
    asked = rows.select(*visit, F.col("item_id").alias("other_id"), F.col("fans").alias("other_fans"),
                        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    found = asking.join(asked, [*visit, "part"]).where(F.col("item_id") != F.col("other_id")).where(reaches_limit)

    ends = ["item_id", "fans", "other_id", "other_fans"]
    one, other = F.struct("fans", "item_id"), F.struct(F.col("other_fans").alias("fans"), F.col("other_id").alias("item_id"))
    with_fans = best.join(popular, "item_id").join(popular.select(
        F.col("item_id").alias("other_id"), F.col("fans").alias("other_fans")).hint("merge"), "other_id")
    pairs = found.select(*ends).unionByName(with_fans.select(*ends)).select(
        F.least(one, other)["item_id"].alias("item_id"), F.greatest(one, other)["item_id"].alias("other_id")).distinct()
    return rows.select(*visit, "item_id", "size", "fans"), stored(pairs, "pairs").hint("merge")


def strongest_links(met: DataFrame, top: int, paired_items: int = 1_000) -> DataFrame:
    """``item_id, other_id, users, row_num``: the ``top`` items that most users met together with each item.

    ``met`` holds distinct rows ``user_id, hour, item_id``, none null.  Ties rank by ``other_id``.
    """
    rows, pairs = candidates(met, top, paired_items)
    visit, link = ["user_id", "hour"], ["user_id", "item_id", "other_id"]
    others = rows.select(*visit, F.col("item_id").alias("other_id"), F.col("fans").alias("other_fans"))
    partners = pairs.groupBy("item_id").agg(F.count("*").alias("partners"))
    items = rows.join(partners.hint("merge"), "item_id")
    by_pair = items.where("partners < size").join(pairs, "item_id").join(others, [*visit, "other_id"])
    by_visit = (items.where("partners >= size").join(others, visit)
                .where("fans < other_fans OR (fans = other_fans AND item_id < other_id)")
                .join(pairs, ["item_id", "other_id"], "left_semi"))
    users = by_pair.select(link).unionByName(by_visit.select(link)).distinct().groupBy("item_id", "other_id").agg(
        F.count("*").alias("users"))
    way = lambda item, other: F.struct(F.col(item).alias("item_id"), F.col(other).alias("other_id"))
    both = users.select(F.inline(F.array(way("item_id", "other_id"), way("other_id", "item_id"))), "users")
    return rank_in_window(both, ["item_id"], [F.col("users").desc(), F.col("other_id").asc()], top)
