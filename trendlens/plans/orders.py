"""Order events, and how page views lead to orders.

Everything here goes by event time, so neither repeated messages nor their order of
arrival change a result.  Alerts for unpaid orders while the topic runs are in
:mod:`trendlens.streaming.deadlines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions import parsing
from trendlens.operators.panes import carry_last, pane_of
from trendlens.operators.sessions import number_sessions
from trendlens.plans.behavior_studies import DAY_S, valid_messages
from trendlens.session import prepare, stored
from trendlens.sources.tables import read_table, spread_over_cores

#: Longest pause within a shopping visit.
VISIT_GAP_S = 1_800


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread_over_cores(read_table(spark, data_dir, "order_log"))


def parse_order_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order events of all valid lines."""
    return parsing.parse_order_event(_raw(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that fail parsing, with the reason."""
    return parsing.order_rejects(_raw(spark, data_dir))


def run(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed order events and the rejected lines under ``out_dir``."""
    parse_order_event(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/orders")
    order_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rejects")


def order_last_view(spark: SparkSession, data_dir: str, limit_s: int = DAY_S) -> DataFrame:
    """The buyer's last view of the ordered item within ``limit_s`` before each order.

    Views and orders are reduced to one row for each second before they are
    sorted together; the orders of that second then join the view found.
    """
    created = parse_order_event(spark, data_dir).where(F.col("event") == "create")
    first = F.min(F.struct("seq", "user_id", "item_id", "ts_s")).alias("first")
    orders = created.groupBy("order_id").agg(first).select("order_id", "first.user_id", "first.item_id", "first.ts_s")

    key = ["user_id", "item_id"]
    views = valid_messages(spark, data_dir).where(F.col("behavior") == "pv").groupBy(*key, "ts_s").agg(
        F.min("msg_id").alias("msg_id"))
    moments = orders.select(*key, "ts_s", pane_of("ts_s", limit_s).alias("_pane")).distinct()
    together = carry_last(views, key, ["ts_s"], limit_s).unionByName(moments, allowMissingColumns=True)
    until_now = Window.partitionBy(*key, "_pane").orderBy("ts_s").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("msg_id").isNotNull(), F.struct("ts_s", "msg_id"))).over(until_now)
    found = together.withColumn("view", latest).where("_carried IS NULL").select(
        *key, "ts_s", F.col("view.msg_id").alias("view_msg_id"), (F.col("ts_s") - F.col("view.ts_s")).alias("delay_s"))
    return orders.join(found.where(F.col("delay_s") <= limit_s), [*key, "ts_s"], "left").select(
        "order_id", *key, "view_msg_id", "delay_s")


def visit_funnel(spark: SparkSession, data_dir: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Shopping visits per user, and how many items or orders got how far in each: viewed, carted, ordered, paid.

    A visit ends where a user pauses for more than ``gap_s``.  Carting and
    ordering count from the first view of the item in the visit on; payments
    count whenever they happened, if in time.
    """
    events = parse_order_event(spark, data_dir)
    payments = events.where(F.col("event") == "pay").groupBy("order_id").agg(F.min("ts_s").alias("paid_s"))
    created = events.where(F.col("event") == "create").select("user_id", "item_id", "ts_s", "order_id", "due_s").distinct()
    in_time = F.coalesce(F.col("paid_s") <= F.col("due_s"), F.lit(False))
    ordered = created.join(payments, "order_id", "left").select(
        "user_id", "item_id", "ts_s", F.lit("create").alias("action"), "order_id", in_time.alias("paid"))
    browsed = valid_messages(spark, data_dir).where(F.col("behavior").isin("pv", "cart")).select(
        "user_id", "item_id", "ts_s", F.col("behavior").alias("action")).distinct()
    actions = stored(browsed.unionByName(ordered, allowMissingColumns=True), "actions")
    placed = stored(number_sessions(actions, "user_id", "ts_s", gap_s), "visits")

    visit = ["user_id", "_session"]
    at = lambda action: F.when(F.col("action") == action, F.col("ts_s"))
    items = placed.groupBy(*visit, "item_id").agg(
        F.min("ts_s").alias("start_s"), F.max("ts_s").alias("end_s"),
        F.min(at("pv")).alias("viewed_s"), F.max(at("cart")).alias("carted_s"))
    visits = items.groupBy(*visit).agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.count("viewed_s").alias("viewed"),
        F.count_if(F.col("carted_s") >= F.col("viewed_s")).alias("carted"))
    after_view = placed.where(F.col("action") == "create").join(
        items.select(*visit, "item_id", "viewed_s"), [*visit, "item_id"]).where("ts_s >= viewed_s")
    orders = after_view.groupBy(*visit, "order_id").agg(F.bool_or("paid").alias("paid")).groupBy(*visit).agg(
        F.count("*").alias("ordered"), F.count_if("paid").alias("paid"))
    none = F.lit(0).cast("long")
    return visits.join(orders, visit, "left").select(
        "user_id", "start_s", "end_s", "viewed", "carted",
        F.coalesce("ordered", none).alias("ordered"), F.coalesce("paid", none).alias("paid"))
