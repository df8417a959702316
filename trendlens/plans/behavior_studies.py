"""Studies of the behaviour log by event time: funnels, rising and related items, and delivery delays.

All of them take every valid message, in any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions import parsing
from trendlens.operators.panes import pane_of
from trendlens.operators.ranking import rank_in_window
from trendlens.operators.related import strongest_links
from trendlens.operators.windows import pane_spans, steady_counts
from trendlens.plans.hot_items import FIVE_MINUTES_MS, HOUR_MS
from trendlens.session import prepare
from trendlens.sources.tables import read_table, spread_over_cores

HOUR_S, DAY_S = 3_600, 86_400
LONGEST_DELAY = 2 ** 63 - 1
#: Items of one user and hour that are paired by one task.
PAIRED_ITEMS = 1_000


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with their typed fields and delivery columns."""
    prepare(spark)
    classified = parsing.classify_behavior(spread_over_cores(read_table(spark, data_dir, "behavior_log")))
    return classified.where(parsing.is_valid(classified, parsing.SURELY_VALID_BEHAVIOR))


def purchase_funnel(spark: SparkSession, data_dir: str, limit_s: int = DAY_S) -> DataFrame:
    """Per item its viewers, and those who put it in the cart or bought it within ``limit_s`` of a view.

    The latest view at or before an action decides whether any view is near
    enough.  Repeated events are dropped first, so one eager user adds at most
    a row per second and behaviour.
    """
    events = valid_messages(spark, data_dir).where(F.col("behavior").isin("pv", "cart", "buy")).select(
        "item_id", "user_id", "behavior", "ts_s").distinct()
    until_now = Window.partitionBy("item_id", "user_id").orderBy("ts_s").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    viewed = F.max(F.when(F.col("behavior") == "pv", F.col("ts_s"))).over(until_now)
    soon = F.coalesce(F.try_subtract("ts_s", viewed) <= limit_s, F.lit(False))
    users = events.withColumn("soon", soon).groupBy("item_id", "user_id").agg(
        F.bool_or(F.col("behavior") == "pv").alias("viewer"),
        F.bool_or((F.col("behavior") == "cart") & F.col("soon")).alias("carter"),
        F.bool_or((F.col("behavior") == "buy") & F.col("soon")).alias("buyer")).where("viewer")
    return users.groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count_if("carter").alias("carters"), F.count_if("buyer").alias("buyers"),
        (F.count_if("buyer") / F.count("*")).alias("conversion"))


def rising_items(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per 1-hour window sliding by 5 minutes, the items whose page views grew most over the hour before.

    Each pane of views counts in its own windows and, as the earlier count, in
    those an hour later.  Only windows in which an item grows are written out.
    """
    views = valid_messages(spark, data_dir).where(F.col("behavior") == "pv").select(
        "item_id", parsing.epoch_ms(F.col("ts_s")).alias("t_ms"))
    hour, none = HOUR_MS // FIVE_MINUTES_MS, F.lit(0).cast("long")
    place = lambda later, now, before: F.struct((F.col("_from") + later).alias("_from"), (F.col("_to") + later).alias("_to"),
                                                now.alias("_now"), before.alias("_before"))
    spans = pane_spans(views, ["item_id"], "t_ms", HOUR_MS, FIVE_MINUTES_MS).select(
        "item_id", F.inline(F.array(place(0, F.col("_n"), none), place(hour, none, F.col("_n")))))
    counts = steady_counts(spans, ["item_id"], 8 * hour, {"cnt": "_now", "prev_cnt": "_before"})
    grown = counts.withColumn("growth", F.col("cnt") - F.col("prev_cnt")).where("growth > 0").select(
        F.explode(F.sequence(F.col("_at"), F.col("_until") - 1)).alias("window"), "item_id", "cnt", "prev_cnt", "growth")
    ends = grown.select((F.col("window") * FIVE_MINUTES_MS).alias("window_end_ms"), *grown.columns[1:])
    return rank_in_window(ends, ["window_end_ms"], [F.col("growth").desc(), F.col("item_id").asc()], top)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, exact percentiles of the seconds between an event and its message's arrival.

    Messages are counted per distinct delay first, so a partition's sort holds
    one row for each delay that occurs, not one for each message.
    """
    arrived = F.unix_seconds("ingest_ts")
    farthest = F.when(F.col("ts_s") < 0, F.lit(LONGEST_DELAY)).otherwise(F.lit(-LONGEST_DELAY - 1))
    delays = valid_messages(spark, data_dir).select(
        "topic_part", F.coalesce(F.try_subtract(arrived, F.col("ts_s")), farthest).alias("delay"))
    counts = delays.groupBy("topic_part", "delay").agg(F.count("*").alias("n"))
    own = Window.partitionBy("topic_part")
    placed = counts.withColumn("upto", F.sum("n").over(own.orderBy("delay"))).withColumn("total", F.sum("n").over(own))
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))
    return placed.groupBy("topic_part").agg(
        F.sum("n").alias("messages"), reached(50).alias("p50_s"), reached(95).alias("p95_s"),
        reached(99).alias("p99_s"), F.max("delay").alias("max_s"))


def also_viewed(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For each item the other items that most users viewed in the same hour.

    Most pairs that a very active user links are never counted, as they cannot
    be among the first ``top`` (see :mod:`trendlens.operators.related`).
    """
    views = valid_messages(spark, data_dir).where(F.col("behavior") == "pv")
    return strongest_links(views.select("user_id", pane_of("ts_s", HOUR_S).alias("hour"), "item_id").distinct(), top,
                           PAIRED_ITEMS)
