"""Per-window rankings.

``row_number`` over a window partition, with the top-N cut written as a
filter directly on the window column: Catalyst then plans a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at
most N rows per window instead of every key.  Ties are broken by the key
ascending, which makes every ranking deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_window(counts: DataFrame, partition_cols: list[str], order: list[Column],
                   n: int | None = None, rank_col: str = "row_num") -> DataFrame:
    """Add ``rank_col`` (BIGINT, from 1, no gaps or shared numbers).

    With ``n`` keep only ``rank_col <= n``.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_n(counts: DataFrame, window_col: str, key: str, n: int, count_col: str = "cnt",
          rank_col: str = "row_num") -> DataFrame:
    """Top ``n`` keys per window by count descending, then key ascending."""
    return rank_in_window(counts, [window_col], [F.col(count_col).desc(), F.col(key).asc()], n, rank_col)
