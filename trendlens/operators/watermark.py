"""Event-time watermarks of rows replayed in arrival order.

A streaming job meets its rows one by one in arrival order; the watermark a
row meets is derived from the largest event time of the rows that arrived
before it.  On a table that order is a column (``msg_id``, ``seq``), and the
quantity is a prefix maximum over that column.

A single running window over the whole table would run in one task.  The
prefix maximum is computed in three distributed steps instead:

1. Cut the arrival order into contiguous blocks of about ``rows_per_block``
   rows, at approximate quantiles of the column (one pass over one column).
2. Take the maximum per block (a partial aggregate, one row per block), and
   the running maximum over the blocks.  That table has one row per block
   and the block count is capped, so it is broadcast with a proven size
   bound.
3. Within each block (one shuffle on the block number), a running maximum
   over the rows strictly before the current one, combined with the maximum
   of all earlier blocks.

Rows that share an arrival value never see each other: the frame is
``RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING`` on an integer order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows per arrival block.  A block is sorted by one task.
ROWS_PER_BLOCK = 2_000_000

#: Upper bound on the number of blocks, which bounds the broadcast prefix table.
MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class Blocks:
    """Contiguous blocks of an integer order column, cut at approximate quantiles.

    Quantiles keep the blocks balanced however the values are spread (dense
    ids, gaps, clusters).  ``splits`` has one entry per boundary, at most
    ``max_blocks - 1`` of them.
    """

    order_col: str
    splits: tuple[float, ...]

    @property
    def count(self) -> int:
        return len(self.splits) + 1

    def assign(self, df: DataFrame, out_col: str = "_block") -> DataFrame:
        """Add ``out_col``: the block of each row, non-decreasing in the order column.

        A binary search over the boundaries, run in the JVM.
        """
        if not self.splits:
            return df.withColumn(out_col, F.lit(0).cast("long"))
        from pyspark.ml.feature import Bucketizer

        bucketizer = Bucketizer(splits=[-math.inf, *self.splits, math.inf], inputCol="_order_value",
                                outputCol="_bucket", handleInvalid="keep")
        staged = df.withColumn("_order_value", F.col(self.order_col).cast("double"))
        return (bucketizer.transform(staged).withColumn(out_col, F.col("_bucket").cast("long"))
                .drop("_order_value", "_bucket"))


#: Quantile grid taken together with the row count, so that one pass plans up to this many blocks.
QUANTILE_GRID = 64


def plan_blocks(df: DataFrame, order_col: str, rows_per_block: int = ROWS_PER_BLOCK,
                max_blocks: int = MAX_BLOCKS) -> Blocks:
    """Cut ``order_col`` into blocks of about ``rows_per_block`` rows.

    One pass over the column returns the row count and a grid of
    approximate quantiles; a second pass is needed only for more than
    ``QUANTILE_GRID`` blocks.  At most ``max_blocks`` numbers reach the
    driver.  The block count is at least the default parallelism, so small
    inputs still use every core.
    """
    grid = [i / QUANTILE_GRID for i in range(1, QUANTILE_GRID)]
    value = F.col(order_col).cast("double")
    stats = df.agg(F.count(value).alias("n"),
                   F.percentile_approx(value, grid, 4 * QUANTILE_GRID).alias("q")).first()
    n = int(stats["n"])
    if n == 0:
        return Blocks(order_col, ())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(max_blocks, max(math.ceil(n / rows_per_block), parallelism)))
    if blocks == 1:
        return Blocks(order_col, ())
    if blocks <= QUANTILE_GRID:
        quantiles = stats["q"]
        cuts = [quantiles[round(k * QUANTILE_GRID / blocks) - 1] for k in range(1, blocks)]
    else:
        probabilities = [k / blocks for k in range(1, blocks)]
        cuts = df.select(value.alias("_v")).approxQuantile("_v", probabilities, 1.0 / (4 * blocks))
    return Blocks(order_col, tuple(sorted(set(c for c in cuts if c is not None))))


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              rows_per_block: int = ROWS_PER_BLOCK, max_blocks: int = MAX_BLOCKS,
              tie_breakers: tuple[str, ...] = (), order_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over rows earlier in arrival order.

    Arrival order is ``order_col`` (an integer).  Without ``tie_breakers``
    "earlier" means a strictly smaller ``order_col``, so rows sharing a value
    never see each other.  With ``tie_breakers`` the order is
    ``(order_col, *tie_breakers)`` and earlier means an earlier row in it.
    Null for rows with no earlier row.  Rows whose ``value_col`` is null
    are skipped as earlier rows (``max`` ignores nulls), so a caller can
    keep rows it will drop later without letting them move the maximum.

    ``order_source`` is any frame holding ``order_col`` for (a superset of)
    the rows, e.g. the raw table before parsing; the blocks are planned from
    it so that planning reads one column instead of the parsed rows.
    """
    blocks = plan_blocks(order_source if order_source is not None else df.select(order_col), order_col,
                         rows_per_block, max_blocks)
    blocked = blocks.assign(df)

    # One shuffle on the block: the running max inside each block.
    if tie_breakers:
        inside = (Window.partitionBy("_block").orderBy(order_col, *tie_breakers)
                  .rowsBetween(Window.unboundedPreceding, -1))
    else:
        inside = Window.partitionBy("_block").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", F.max(value_col).over(inside))

    # One row per block.  Catalyst computes it as its own partial aggregate
    # over the input (a second, narrow pass); the running max over the
    # blocks is a table with one row per block.
    per_block = within.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_block", F.max("_block_max").over(before).alias("_before_block"))

    out = within.join(F.broadcast(prefix), "_block", "left")
    return out.withColumn(out_col, F.greatest("_within", "_before_block")).drop("_block", "_within", "_before_block")
