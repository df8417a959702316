"""Event-time windows as integer arithmetic on epoch milliseconds.

Windows are half-open ``[E - size, E)`` and aligned to the epoch; a window is
identified by its end ``E``.  When the slide divides the size, a row at time
``t`` lies in the windows ending at ``(floor(t / slide) + k) * slide`` for
``k = 1 .. size / slide``.  Lateness only ever cuts off the earliest of those
windows, so the accepted windows of a row are the contiguous range
``k_lo .. size / slide`` and window assignment is
``explode(sequence(k_lo, n))`` - plain JVM expressions, no Python.

Sliding counts are computed pane first (Li et al., "No pane, no gain",
SIGMOD Record 2005): rows are counted per slide-sized pane, key and first
accepted window.  That aggregation is also a map-side combine, so a hot key
does not overload one task.

Each of those counts then adds at the first window that takes it and subtracts
after the last one.  Only these changes are shuffled and sorted; running sums
over them give stretches of windows with one count, and the 12 or 120 windows
of a row are written out last, in the task that counted them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fan_out_partitions(spark) -> int:
    """Partitions for a fan-out stage: the shuffle setting, which grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def floor_div(col_name: str, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return F.expr(f"({col_name} - pmod({col_name}, {n}L)) div {n}L")


def first_accepted(t_col: str, threshold_col: str | None, slide: int) -> Column:
    """Smallest ``k >= 1`` whose window end ``(floor(t/slide)+k)*slide`` exceeds the threshold.

    A null threshold (no earlier rows) accepts every window.
    """
    if threshold_col is None:
        return F.lit(1)
    k = floor_div(threshold_col, slide) - floor_div(t_col, slide) + F.lit(1)
    return F.when(F.col(threshold_col).isNull(), F.lit(1)).otherwise(F.greatest(F.lit(1), k))


def windows_after(t_col: str, threshold_col: str | None, slide: int, n: int) -> Column:
    """How many of a row's ``n`` windows end strictly after the threshold."""
    return F.lit(n + 1) - F.least(F.lit(n + 1), first_accepted(t_col, threshold_col, slide))


def pane_spans(rows: DataFrame, keys: list[str], t_col: str, size: int, slide: int,
               threshold_col: str | None = None, pane_first: bool = True) -> DataFrame:
    """``*keys, _from, _to, _n``: row counts with the numbers (end / slide) of the first and last window that take them."""
    n = size // slide
    panes = rows.select(*keys, floor_div(t_col, slide).alias("_pane"),
                        first_accepted(t_col, threshold_col, slide).cast("int").alias("_k_lo")).where(F.col("_k_lo") <= n)
    if pane_first:
        panes = panes.groupBy("_pane", "_k_lo", *keys).agg(F.count(F.lit(1)).alias("_n"))
    else:
        panes = panes.withColumn("_n", F.lit(1).cast("long"))
    return panes.select(*keys, (F.col("_pane") + F.col("_k_lo")).alias("_from"), (F.col("_pane") + n).alias("_to"), "_n")


#: A row in more windows than this gets further tasks to write them out (see :func:`sliding_counts`).
WINDOWS_PER_SHARE = 15


def steady_counts(spans: DataFrame, keys: list[str], width: int, counts: dict[str, str] | None = None,
                  shares: int = 1) -> DataFrame:
    """``*keys, _block, _at, _until, cnt``: stretches of windows, from ``_at`` to before ``_until``, with one count above 0.

    ``counts`` maps the names of the sums to those of the spans' counts (``{"cnt": "_n"}``); one above 0 is enough.

    Windows are cut into blocks of ``width``, so a busy key is counted by as many tasks as it has blocks.
    ``shares`` multiplies the number of tasks, for callers that make many rows of each stretch.
    """
    blocks = F.sequence(floor_div("_from", width), floor_div("_to", width))
    # Spans are small next to the windows they stand for, so adaptive execution would pack
    # them into very few partitions; a fixed number keeps the work spread over the cluster.
    cut = spans.withColumn("_block", F.explode(blocks)).repartition(
        fan_out_partitions(spans.sparkSession) * shares, *keys, "_block")
    counts = counts or {"cnt": "_n"}
    change = lambda at, sign: F.struct(at.alias("_at"), *((F.col(n) * sign).alias(n) for n in counts.values()))
    start = F.greatest("_from", F.col("_block") * width)
    end = F.least(F.col("_to") + 1, (F.col("_block") + 1) * width)
    changes = cut.select(*keys, "_block", F.inline(F.array(change(start, 1), change(end, -1))))
    order = Window.partitionBy(*keys, "_block").orderBy("_at")
    # Of several changes at one window the last has the next window as its end, the others an empty stretch.
    return changes.select(*keys, "_block", "_at", F.lead("_at").over(order).alias("_until"),
                          *(F.sum(n).over(order).alias(name) for name, n in counts.items())
                          ).where(F.greatest(*counts, F.lit(0)) > 0).where("_until > _at")


def span_counts(spans: DataFrame, keys: list[str], count: int, slide: int, count_col: str = "cnt",
                shares: int = 1, asked: DataFrame | None = None) -> DataFrame:
    """``window_end_ms, *keys, cnt`` from spans over at most ``count`` windows each.

    With ``asked``, distinct rows ``*keys, _from, _to``, only those windows of those keys are written out.
    """
    if asked is None:
        steady = steady_counts(spans, keys, 8 * count, shares=shares).withColumnRenamed("cnt", "_cnt")
    else:
        # What is asked for adds nothing to a count, but cuts the stretches where it starts and ends.
        number = lambda n: F.lit(n).cast("long")
        marked = spans.withColumn("_mark", number(0)).unionByName(asked.withColumns({"_n": number(0), "_mark": number(1)}))
        steady = steady_counts(marked, keys, 8 * count, {"_cnt": "_n", "_asked": "_mark"}, shares).where(
            "_asked > 0 AND _cnt > 0")
    windows = steady.select(F.explode(F.sequence(F.col("_at"), F.col("_until") - 1)).alias("_window"), *keys, "_cnt")
    return windows.select((F.col("_window") * F.lit(slide)).alias("window_end_ms"), *keys, F.col("_cnt").alias(count_col))


def sliding_counts(rows: DataFrame, keys: list[str], t_col: str, size: int, slide: int,
                   threshold_col: str | None = None, count_col: str = "cnt",
                   pane_first: bool = True) -> DataFrame:
    """``window_end_ms, *keys, cnt``: rows per key and accepted sliding window.

    ``t_col`` is event time in ms.  A row counts in window ``E`` when the
    threshold is null or ``E > threshold``.  Windows without a counted row
    give no row.

    The tasks grow in number with the windows of a row.  Each then holds few enough keys for the
    dictionary of a Parquet file; beyond that, a file repeats a key's text for every window.
    """
    if size % slide:
        raise ValueError("sliding_counts needs a slide that divides the size; use sliding_window_aggregate")
    spans = pane_spans(rows, keys, t_col, size, slide, threshold_col, pane_first)
    count = size // slide
    return span_counts(spans, keys, count, slide, count_col, shares=max(1, count // WINDOWS_PER_SHARE))


def sliding_window_aggregate(rows: DataFrame, keys: list[str], ts_col: str, size: str, slide: str | None,
                             aggs: dict[str, Column]) -> DataFrame:
    """Caller-supplied mergeable aggregates per key and event-time window.

    ``aggs`` maps output names to aggregate expressions.  Uses Spark's
    ``window`` (tumbling when ``slide`` is None), which also handles slides
    that do not divide the size, and adds ``window_start`` and
    ``window_end``.  Partial aggregation happens before the shuffle, so the
    aggregates must be mergeable (built-in aggregates are).
    """
    win = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    return (rows.groupBy(*keys, win.alias("_w"))
            .agg(*[c.alias(name) for name, c in aggs.items()])
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *aggs.keys()))
