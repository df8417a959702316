"""Top N per sliding window from change points.

With many windows per row, a count per key and window repeats most keys over and
over: a key seen once has the same count in every window that holds it.  Here a
key is the list of places where its count changes.  Every pane count adds at the
first window that takes it and subtracts after the last one, and running sums over
a key's changes give intervals of windows with one count.

The intervals of a task's keys, sorted by count within blocks of windows, fill the
N places of every window from the best down.  A block is left as soon as all of its
windows are full, so rare keys cost nothing there.  Only those places are
shuffled, at most N for each window and task, and ranked for good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_n
from trendlens.operators.windows import pane_spans, steady_counts


def fill_places(n: int, width: int):
    """Arrow step over intervals sorted by block and rank: the best ``n`` keys of every window, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, taken = None, np.zeros(width, np.int64)
        for batch in batches:
            blocks, starts, ends = (np.asarray(batch.column(i)) for i in range(3))
            borders = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
            rows, windows = [], []
            for first, last in zip(borders, [*borders[1:], len(blocks)]):
                if blocks[first] != block:
                    block, taken = blocks[first], np.zeros(width, np.int64)
                for i in range(first, last):
                    free = np.flatnonzero(taken[starts[i]:ends[i]] < n)
                    if len(free):
                        free += starts[i]
                        taken[free] += 1
                        rows.append(np.full(len(free), i))
                        windows.append(free + block * width)
                    elif taken.min() == n:
                        break
            if rows:
                own = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(windows)), batch.column(3).take(own),
                                                  batch.column(4).take(own)], names=["window", "key", "cnt"])
    return run


def block_width(count: int) -> int:
    """Windows of a block, for spans over at most ``count`` windows."""
    return 2 * count


def span_top_n(spans: DataFrame, key: str, count: int, slide: int, n: int) -> DataFrame:
    """``window_end_ms, key, cnt, row_num`` from spans (see :mod:`trendlens.operators.windows`) over at most ``count`` windows."""
    return steady_top_n(steady_counts(spans, [key], block_width(count)), key, count, slide, n)


def steady_top_n(steady: DataFrame, key: str, count: int, slide: int, n: int) -> DataFrame:
    """``window_end_ms, key, cnt, row_num`` from stretches of windows with one count, in blocks of ``block_width(count)``."""
    width = block_width(count)
    placed = steady.select(
        "_block", (F.col("_at") - F.col("_block") * width).alias("start"),
        (F.col("_until") - F.col("_block") * width).alias("end"), key, "cnt")
    kind = steady.schema[key].dataType.simpleString()
    best = placed.sortWithinPartitions("_block", F.col("cnt").desc(), key).mapInArrow(
        fill_places(n, width), f"window long, key {kind}, cnt long")
    return top_n(best.select((F.col("window") * slide).alias("window_end_ms"), F.col("key").alias(key), "cnt"),
                 "window_end_ms", key, n)


def sliding_top_n(rows: DataFrame, key: str, t_col: str, size: int, slide: int, n: int,
                  threshold_col: str | None = None) -> DataFrame:
    """``window_end_ms, key, cnt, row_num``: the ``n`` most frequent keys of every window, ties by key ascending.

    Rows count as in :func:`trendlens.operators.windows.sliding_counts`.
    """
    if size % slide:
        raise ValueError("the slide must divide the window size")
    return span_top_n(pane_spans(rows, [key], t_col, size, slide, threshold_col), key, size // slide, slide, n)
