"""Caller logic over the windows of a stream once they are complete.

Two entry points, matching the two ways a windowed job hands control to user
code:

* :func:`windowed_aggregate` - caller-supplied mergeable aggregates per key
  and sliding window, with the key and window end attached.  Rows are
  aggregated per pane, and panes are merged into windows.
* :func:`process_closed_windows` - caller logic (a pandas function) over all
  rows of each window after the window has closed.  A window may hold any
  number of keys, so the logic runs in two rounds.  First the rows are
  hash-partitioned by (window, key bucket) and sorted, and each task streams
  through its Arrow batches folding every (window, bucket) run into one
  result - memory holds one batch and one result, however hot the window.
  Then the logic runs once per window on the bucket results.  That is exact
  for *reducing* logic - logic whose result on a union equals its result on
  the union of its results on the parts, as a top-N is - and the second
  round's groups hold at most ``buckets`` results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.windows import fan_out_partitions, floor_div


@dataclass(frozen=True)
class PaneAggregate:
    """An aggregate in two steps: ``partial`` over the rows of a pane, ``merge`` over panes, then ``finish``."""

    partial: Column
    merge: Callable[[str], Column]
    finish: Callable[[str], Column] = F.col


def windowed_aggregate(rows: DataFrame, keys: list[str], t_col: str, size: int, slide: int,
                       aggs: dict[str, PaneAggregate]) -> DataFrame:
    """``*keys, window_end_ms, *aggs`` per key and window ``[E - size, E)`` sliding by ``slide``.

    ``t_col`` is event time in ms.  Each row is aggregated once, in its
    slide-sized pane; only the panes' results, numbers or sketches, fan out
    into the windows and are merged there.
    """
    if size % slide:
        raise ValueError("the slide must divide the window size")
    panes = rows.groupBy(*keys, floor_div(t_col, slide).alias("_pane")).agg(*(a.partial.alias(c) for c, a in aggs.items()))
    ends = F.transform(F.sequence(F.lit(1), F.lit(size // slide)), lambda k: (F.col("_pane") + k) * slide)
    windows = panes.repartition(fan_out_partitions(rows.sparkSession), *keys, "_pane").select(
        *keys, F.explode(ends).alias("window_end_ms"), *aggs)
    merged = windows.groupBy(*keys, "window_end_ms").agg(*(a.merge(c).alias(c) for c, a in aggs.items()))
    return merged.select(*keys, "window_end_ms", *(a.finish(c).alias(c) for c, a in aggs.items()))


def _fold_sorted_runs(logic, window_col: str):
    """mapInPandas body: fold each contiguous (window, bucket) run of sorted batches with ``logic``."""
    def run(batches):
        acc = None
        acc_key = None
        for pdf in batches:
            for key, part in pdf.groupby([window_col, "_bucket"], sort=False):
                rows = part.drop(columns=["_bucket"])
                if acc is not None and key == acc_key:
                    acc = logic(pd.concat([acc, rows], ignore_index=True))
                    continue
                if acc is not None:
                    yield acc
                acc, acc_key = logic(rows), key
        if acc is not None:
            yield acc
    return run


def process_closed_windows(rows: DataFrame, window_col: str, key_col: str,
                           logic: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
                           buckets: int = 8) -> DataFrame:
    """Run reducing ``logic`` over each window's rows (see the module text).

    ``logic`` receives rows of one window as a pandas frame with the columns
    of ``rows`` and returns rows of ``schema``, whose columns must be those
    of ``rows`` so that results can be folded again.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key_col), F.lit(buckets)))
    partials = (bucketed.repartition(window_col, "_bucket")
                .sortWithinPartitions(window_col, "_bucket")
                .mapInPandas(_fold_sorted_runs(logic, window_col), schema))
    return partials.groupBy(window_col).applyInPandas(logic, schema)
