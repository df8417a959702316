"""Replay a table as a stream whose micro-batches are ranges of a column.

Each range is written to the stream's source folder in as many files as the cluster
has cores, and the stream then runs from its checkpoint until it has read them: the
files of one range form one micro-batch.  A range often lies in one row group of the
table, and a stream that read it from there would parse the micro-batch in one task.
The range is a plain filter, so it reaches the table's scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_ranges(df: DataFrame, column: str, count: int) -> list[tuple[int, int]]:
    """``count`` adjoining ranges ``[low, high)`` of equal width that hold all values of a whole-number column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return [(0, 1)]
    width = (high - low) // count + 1
    return [(low + i * width, low + (i + 1) * width) for i in range(count)]


def replay(df: DataFrame, folder: str, column: str, ranges: Iterable[tuple[int | Column, int | Column]],
           run: Callable[[], object]) -> None:
    """For each range add its rows to ``folder`` and call ``run``, which drains the stream that reads there."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    for low, high in ranges:
        df.where((F.col(column) >= low) & (F.col(column) < high)).repartition(cores).write.mode("append").parquet(folder)
        run()
