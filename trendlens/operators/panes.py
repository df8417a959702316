"""Rows of a key looked up in the recent past, without one task per key.

To find the latest earlier row within a limit, a key's time is cut into panes as
long as the limit.  That row lies in the same pane, or it is the last one of the
pane before.  So every pane gets a copy of the last row before it, and each pane is
sorted by itself: a busy key is spread over as many tasks as it has panes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pane_of(time: str, width: int) -> Column:
    """Number of the pane of ``width`` that holds an integer time; right for every 64-bit value."""
    return F.expr(f"{time} div {width}L - IF({time} % {width}L < 0, 1L, 0L)")


def carry_last(rows: DataFrame, keys: list[str], order: list[str], width: int) -> DataFrame:
    """``rows`` with ``_pane``, and the last row of every key and pane once more in the next pane.

    ``order`` names the columns that order a key's rows, an integer time first;
    ``_carried`` marks the copies.
    """
    paned = rows.withColumn("_pane", pane_of(order[0], width))
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    last = paned.groupBy(*keys, "_pane").agg(F.max(F.struct(*order, *rest)).alias("_last"))
    copies = last.select(*keys, "_last.*", (F.col("_pane") + 1).alias("_pane"), F.lit(True).alias("_carried"))
    return paned.withColumn("_carried", F.lit(False)).unionByName(copies)
