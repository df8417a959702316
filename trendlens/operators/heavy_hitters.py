"""Approximate top-N per sliding window with a bounded count error.

For very large streams the exact counts of every (window, key) pair are the
expensive part: each row fans out into ``size / slide`` windows and the long
tail of keys is carried through the whole fan-out.  This operator prunes the
tail per pane before the fan-out, with a provable error bound.

Let ``n_p`` be the rows of pane ``p`` and ``d_p = floor(n_p / divisor)``.
A pane keeps key ``k`` only when its count ``c_p(k) > d_p``; at most
``divisor`` keys per pane can pass, whatever the key count.  The estimate of
key ``k`` in window ``E`` is

    est = sum over panes p of E of ( c_p(k) if kept else d_p )

Since a dropped count is at most ``d_p``, ``c <= est <= c + sum(d_p) <= c +
n / divisor`` where ``n`` is the window's row count.  Keys kept in no pane of
a window have ``c <= n / divisor`` and are not reported.  Ranking the kept
keys by ``est`` then returns every key with ``c > c_N + e`` and only keys
with ``c >= c_N - e`` (``c_N`` the true N-th count, ``e = n / divisor``).

Counting per (pane, key) is a hash aggregate with map-side combine, so a hot
key is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_n
from trendlens.operators.windows import fan_out_partitions, floor_div


def _fan_out(df: DataFrame, windows: int, slide: int) -> DataFrame:
    return (df.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(windows))))
            .withColumn("window_end_ms", (F.col("_pane") + F.col("_k")) * F.lit(slide))
            .drop("_k"))


def approx_top_n(rows: DataFrame, key: str, t_col: str, size: int, slide: int, n: int,
                 divisor: int = 1000, est_col: str = "est_cnt") -> DataFrame:
    """``window_end_ms, key, est_cnt, row_num``: approximate top ``n`` per sliding window.

    ``t_col`` is event time in ms; the count error is at most
    ``rows_in_window / divisor``.
    """
    windows = size // slide
    pane_counts = (rows.select(key, floor_div(t_col, slide).alias("_pane"))
                   .groupBy("_pane", key).agg(F.count(F.lit(1)).alias("_c")))
    slack = (pane_counts.groupBy("_pane").agg(F.sum("_c").alias("_n"))
             .select("_pane", F.expr(f"_n div {divisor}L").alias("_d")))
    parts = fan_out_partitions(rows.sparkSession)
    kept = (pane_counts.join(slack, "_pane")
            .where(F.col("_c") > F.col("_d"))
            .select("_pane", key, (F.col("_c") - F.col("_d")).alias("_excess"))
            .repartition(parts, "_pane", key))
    window_slack = _fan_out(slack, windows, slide).groupBy("window_end_ms").agg(F.sum("_d").alias("_slack"))
    window_excess = _fan_out(kept, windows, slide).groupBy("window_end_ms", key).agg(
        F.sum("_excess").alias("_excess"))
    estimates = window_excess.join(window_slack, "window_end_ms").select(
        "window_end_ms", key, (F.col("_excess") + F.col("_slack")).cast("long").alias(est_col))
    return top_n(estimates, "window_end_ms", key, n, count_col=est_col)
