"""Where visitors go next: the pages requested most often right after each page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.panes import carry_last
from trendlens.operators.ranking import top_n
from trendlens.plans.hot_pages import filter_get_requests

#: Longest pause between two requests that still makes a step.
STEP_S = 1_800


def page_paths(spark: SparkSession, data_dir: str, limit_s: int = STEP_S, top: int = 3) -> DataFrame:
    """For each page the pages that most often follow it within ``limit_s``, with their share of all steps from it.

    A visitor is an address together with a user name.
    """
    visitor, order = ["ip", "user_id"], ["s", "seq", "url"]
    requests = filter_get_requests(spark, data_dir).select(*visitor, F.unix_seconds("ts").alias("s"), "seq", "url")
    before = F.lag(F.struct("s", "url")).over(Window.partitionBy(*visitor, "_pane").orderBy(*order))
    steps = carry_last(requests, visitor, order, limit_s).withColumn("before", before).where(
        ~F.col("_carried") & (F.col("s") - F.col("before.s") <= limit_s))
    counts = steps.groupBy(F.col("before.url").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count("*").alias("cnt"))
    totals = counts.groupBy("from_url").agg(F.sum("cnt").alias("steps"))
    return top_n(counts, "from_url", "to_url", top).join(totals, "from_url").select(
        "from_url", "to_url", "cnt", (F.col("cnt") / F.col("steps")).alias("share"), "row_num")
