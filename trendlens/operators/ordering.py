"""Gap-free positions in a sort order, without one task per key or per table.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task, and
``row_number() OVER (PARTITION BY key ...)`` runs a hot key in one task.
Here the leading sort value is cut into contiguous ranges at its approximate
quantiles.  Rows are numbered inside each (key, range) by one task each,
and every (key, range) gets the number of rows of its key in earlier ranges
as an offset.  Without keys the offset table has one row per range and is
broadcast (the range count is capped); with keys it is joined on
``(key, range)`` and both sides of that join are balanced.

:func:`numbered` cuts the whole sort order instead of its leading value, so that
ties and a single busy key are split too, for the price of one written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.watermark import plan_blocks
from trendlens.session import new_work_dir

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 20_000


def positions(df: DataFrame, order: list[Column], range_source: Column, partition_cols: tuple[str, ...] = (),
              pos_col: str = "pos", rows_per_range: int = ROWS_PER_RANGE, max_ranges: int = MAX_RANGES) -> DataFrame:
    """Add ``pos_col`` (from 1, no gaps) in ``order`` within each ``partition_cols`` group.

    ``range_source`` is a numeric expression that is non-decreasing in
    ``order`` (e.g. the leading sort column); ranges are cut at its
    approximate quantiles.  ``order`` must be a total order for positions to
    be deterministic.
    """
    keyed = df.withColumn("_rk", range_source)
    ranged = plan_blocks(keyed.select("_rk"), "_rk", rows_per_range, max_ranges).assign(keyed, "_range")

    keys = list(partition_cols)
    sizes = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) \
        if keys else Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    if not keys:
        offsets = F.broadcast(offsets)

    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    numbered = ranged.withColumn("_i", F.row_number().over(within))
    return (numbered.join(offsets, [*keys, "_range"])
            .withColumn(pos_col, (F.col("_offset") + F.col("_i")).cast("long"))
            .drop("_rk", "_range", "_i", "_offset"))


def sorted_ranges(df: DataFrame, order: list[Column], partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """``df`` sorted over all partitions by ``partition_cols`` and ``order``, with ``_range`` and place ``_i`` in it.

    Spark samples the whole sort order to cut the ranges, so rows that agree in
    all but the last column of ``order`` are still spread over several tasks.
    """
    by = [*(F.col(c).asc() for c in partition_cols), *order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    return ordered.withColumns({"_range": F.shiftright("_at", 33), "_i": F.col("_at") % (1 << 33)}).drop("_at")


def numbered(df: DataFrame, order: list[Column], partition_cols: tuple[str, ...] = (), pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col`` (from 1, no gaps) in ``order`` within each ``partition_cols`` group, however large the group.

    ``order`` must be a total order and the partition columns not null.  The
    sorted rows are written once, because another run could sample other
    ranges.  A row's position is its place in its range plus the number of its
    group's rows in earlier ranges; that table has at most one row for each
    group and range border.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "sorted")
    ordered = sorted_ranges(df, order, partition_cols)
    ordered.write.parquet(path)
    rows = spark.read.schema(ordered.schema).parquet(path)
    keys = [*partition_cols, "_range"]
    runs = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*keys, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    if not partition_cols:
        # One row for each range; without the hint all sorted rows are shuffled again to meet it.
        runs = F.broadcast(runs)
    return rows.join(runs, keys).withColumn(pos_col, F.col("_i") + F.col("_offset")).drop("_range", "_i", "_offset")
