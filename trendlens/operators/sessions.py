"""Activity sessions per key without sending a busy key to one task.

Spark's batch ``session_window`` shuffles every row of a key to one task
before merging, so a key holding a large share of the rows is sorted by a
single task.  Here sessions are found as gaps and islands over time blocks:

1. event time is cut into blocks (approximate quantiles, see
   :mod:`trendlens.operators.watermark`); rows are sorted per (key, block);
2. a row starts a session when the previous row of its key - in its block,
   or the last row of the key's previous non-empty block - is more than
   ``gap`` earlier;
3. session numbers are the running count of starts: per block, plus the
   starts of the key's earlier blocks (a small per-(key, block) table);
4. a partial aggregate per (key, session number) gives the statistics.

Every shuffle is keyed by (key, block) or (key, session), so a busy key is
spread over as many tasks as it has blocks and sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.watermark import plan_blocks


def number_sessions(rows: DataFrame, key: str, t_col: str, gap: int, tie_breaker: str | None = None,
                    rows_per_block: int = 2_000_000) -> DataFrame:
    """``rows`` with ``_session``, which tells the sessions of one key apart.

    ``t_col`` is an integer time; rows at most ``gap`` apart (equal times
    included) belong to one session.  ``tie_breaker`` orders rows with equal
    times (it does not change the sessions, only makes the sort total).
    """
    blocks = plan_blocks(rows.select(t_col), t_col, rows_per_block)
    blocked = blocks.assign(rows)
    order = [t_col] + ([tie_breaker] if tie_breaker else [])

    # Last time of each (key, block), and of the key's previous non-empty block.
    ends = blocked.groupBy(key, "_block").agg(F.max(t_col).alias("_block_last"))
    by_block = Window.partitionBy(key).orderBy("_block")
    ends = ends.withColumn("_prev_block_last", F.lag("_block_last").over(by_block))

    in_block = Window.partitionBy(key, "_block").orderBy(*order)
    prev = F.coalesce(F.lag(t_col).over(in_block), F.col("_prev_block_last"))
    # No difference: there is no previous row, or it is further away than 64 bits can say.
    starts_here = F.coalesce(F.try_subtract(F.col(t_col), prev) > F.lit(gap), F.lit(True))
    marked = (blocked.join(ends.select(key, "_block", "_prev_block_last"), [key, "_block"])
              .withColumn("_start", starts_here.cast("int")))
    numbered = marked.withColumn("_local_no", F.sum("_start").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    starts = marked.groupBy(key, "_block").agg(F.sum("_start").alias("_starts"))
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(key, "_block", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset"))

    with_no = numbered.join(offsets, [key, "_block"]).withColumn("_session", F.col("_offset") + F.col("_local_no"))
    return with_no.select(*rows.columns, "_session")


def sessions(rows: DataFrame, key: str, t_col: str, gap: int, aggs: dict[str, Column],
             tie_breaker: str | None = None, rows_per_block: int = 2_000_000) -> DataFrame:
    """``key, session_start_t, session_last_t, *aggs`` per session (see :func:`number_sessions`)."""
    return number_sessions(rows, key, t_col, gap, tie_breaker, rows_per_block).groupBy(key, "_session").agg(
        F.min(t_col).alias("session_start_t"), F.max(t_col).alias("session_last_t"),
        *[c.alias(name) for name, c in aggs.items()]).drop("_session")
