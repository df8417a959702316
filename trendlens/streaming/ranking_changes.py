"""A top-N per sliding window kept current on a stream, emitted as additions and retractions.

The state is a log: every micro-batch appends its counts per slide-sized pane and
key, once, and nothing is rewritten.  A window's count is the sum of its panes.

A ranking is maintained from what a micro-batch touched.  Counts only grow, so a
key can enter a window's top N only when the batch counted it there: the new top N
lies among the N rows shown before and the touched keys.  Only the panes of
touched keys are read back and fan out into windows.

``ranked/batch_id=<batch>`` holds, for every window still open before the batch,
the rows shown before and after it side by side.  The changes are the rows in
which the two sides differ, and the right side is the state of the next batch.
``meta/batch_id=<batch>.json`` is written last and marks the batch complete.  A
batch that Spark repeats after a failure reads the same earlier state and
overwrites its own files, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.ranking import rank_in_window
from trendlens.operators.sliding_ranking import block_width, span_top_n, steady_top_n
from trendlens.operators.windows import first_accepted, floor_div, span_counts, steady_counts
from trendlens.streaming.storage import child_names, read_small_text, write_small_text


def previous_meta(spark: SparkSession, folder: str, batch_id: int) -> tuple[int | None, dict]:
    """The latest completed batch before ``batch_id`` under ``folder``, and what its meta file says."""
    done = [int(name[len("batch_id="):-len(".json")]) for name in child_names(spark, f"{folder}/meta")
            if name.startswith("batch_id=") and name.endswith(".json")]
    earlier = [b for b in done if b < batch_id]
    if not earlier:
        return None, {}
    return max(earlier), json.loads(read_small_text(spark, f"{folder}/meta/batch_id={max(earlier)}.json"))


def write_meta(spark: SparkSession, folder: str, batch_id: int, meta: dict) -> None:
    write_small_text(spark, f"{folder}/meta/batch_id={batch_id}.json", json.dumps(meta))


@dataclass(frozen=True)
class PaneLog:
    """Counts per pane, key and first accepted window, appended once per micro-batch."""

    folder: str
    key: str
    size_ms: int
    slide_ms: int

    @property
    def windows(self) -> int:
        return self.size_ms // self.slide_ms

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/panes/batch_id={batch_id}"

    def last_end(self, t_ms: int) -> int:
        """End of the last window that holds the time."""
        return (t_ms // self.slide_ms + self.windows) * self.slide_ms

    def append(self, rows: DataFrame, after: str, batch_id: int) -> int | None:
        """Count ``rows`` in their windows that end after the column ``after`` (all, where it is null).

        Rows carry ``t_ms``, the key and ``counted``; those that are not counted
        only move time.  Returns the largest time among the rows that some
        window still takes, as older ones cannot be the largest so far.
        """
        timed = rows.select(self.key, "t_ms", "counted", floor_div("t_ms", self.slide_ms).alias("pane"),
                            first_accepted("t_ms", after, self.slide_ms).cast("int").alias("first"))
        (timed.where(F.col("t_ms").isNotNull() & (F.col("first") <= self.windows)).groupBy("pane", "first", self.key)
         .agg(F.count_if("counted").alias("n"), F.max("t_ms").alias("newest"))
         .write.mode("overwrite").parquet(self.path(batch_id)))
        return rows.sparkSession.read.schema("newest long").parquet(self.path(batch_id)).agg(F.max("newest")).first()[0]

    def read(self, spark: SparkSession, batches: list[int], key_type: T.DataType) -> DataFrame:
        schema = T.StructType([T.StructField("pane", T.LongType()), T.StructField("first", T.IntegerType()),
                               T.StructField(self.key, key_type), T.StructField("n", T.LongType())])
        if not batches:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*map(self.path, batches)).where("n > 0")

    def spans(self, panes: DataFrame, after: int | None, until: int | None = None, *more: str) -> DataFrame:
        """The pane counts, and the columns ``more``, with the numbers of the windows that take them.

        Those windows end after ``after`` and not after ``until``.
        """
        first, last = F.col("pane") + F.col("first"), F.col("pane") + self.windows
        if after is not None:
            first = F.greatest(first, F.lit(after // self.slide_ms + 1))
        if until is not None:
            last = F.least(last, F.lit(until // self.slide_ms))
        return panes.select(self.key, first.cast("long").alias("_from"), last.cast("long").alias("_to"),
                            F.col("n").alias("_n"), *more).where("_from <= _to")

    def counts(self, panes: DataFrame, after: int | None, until: int | None = None,
               asked: DataFrame | None = None) -> DataFrame:
        """``window_end_ms, key, cnt`` over the windows that end after ``after`` and not after ``until``.

        ``asked`` limits them further (see :func:`trendlens.operators.windows.span_counts`).
        """
        return span_counts(self.spans(panes, after, until), [self.key], self.windows, self.slide_ms, asked=asked)

    def steady(self, panes: DataFrame, after: int | None, until: int | None = None, **sums: str) -> DataFrame:
        """The same counts as ``key, _block, _at, _until, cnt``: stretches of windows with one count.

        ``sums`` names further sums and the columns of ``panes`` that they add up.
        """
        return steady_counts(self.spans(panes, after, until, *sums.values()), [self.key], block_width(self.windows),
                             {"cnt": "_n", **sums})

    def steady_top(self, counted: DataFrame, n: int) -> DataFrame:
        """:meth:`top` of stored stretches ``first_end_ms, last_end_ms, key, cnt`` that :meth:`steady` gave."""
        steady = counted.select(self.key, floor_div("first_end_ms", self.slide_ms).alias("_at"),
                                (floor_div("last_end_ms", self.slide_ms) + 1).alias("_until"), "cnt")
        return steady_top_n(steady.withColumn("_block", floor_div("_at", block_width(self.windows))), self.key,
                            self.windows, self.slide_ms, n)

    def top(self, panes: DataFrame, n: int, after: int | None, until: int | None = None) -> DataFrame:
        """``window_end_ms, key, cnt, row_num``: the ``n`` most frequent keys of these windows."""
        return span_top_n(self.spans(panes, after, until), self.key, self.windows, self.slide_ms, n)


@dataclass(frozen=True)
class RankingChanges:
    """The changes of every window's top N after each micro-batch, for windows that close by arrival.

    A row counts in a window unless an earlier micro-batch held an event at or
    past the window's end.  The batches carry ``t_ms`` (null for invalid rows),
    the key and a boolean ``counted``.
    """

    folder: str
    key: str
    key_type: T.DataType
    size_ms: int
    slide_ms: int
    top: int

    @property
    def log(self) -> PaneLog:
        return PaneLog(self.folder, self.key, self.size_ms, self.slide_ms)

    @property
    def _ranked_schema(self) -> T.StructType:
        long = T.LongType()
        return T.StructType([T.StructField("window_end_ms", long), T.StructField(self.key, self.key_type),
                             *(T.StructField(c, long) for c in ("old_cnt", "old_row_num", "cnt", "row_num"))])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch and write how it changes the rankings."""
        spark, log = batch.sparkSession, self.log
        previous, meta = previous_meta(spark, self.folder, batch_id)
        closed = meta.get("max_t")

        newest = log.append(batch.withColumn("_closed", F.lit(closed).cast("long")), "_closed", batch_id)

        # Batches whose panes reach into a window that was open before this one.
        live = {int(b): end for b, end in meta.get("live", {}).items() if closed is None or end > closed}
        if newest is not None:
            live[batch_id] = log.last_end(newest)
        # The keys of a batch can be many; a broadcast would collect them in the driver.
        touched = log.read(spark, [batch_id], self.key_type).select(self.key)
        panes = log.read(spark, sorted(live), self.key_type).join(touched.hint("merge"), self.key, "left_semi")
        shown = self._shown(spark, previous, closed)
        row, old = ["window_end_ms", self.key], shown.withColumnsRenamed({"cnt": "old_cnt", "row_num": "old_row_num"})
        counted = log.top(panes, self.top, closed).select(*row, "cnt")
        # A touched key keeps its old count here if it is not among the best touched ones.  Those have at least
        # its new count, so it stays behind them either way.
        merged = (counted.unionByName(old.withColumn("cnt", F.col("old_cnt")), allowMissingColumns=True)
                  .repartition("window_end_ms").groupBy(*row).agg(*(F.max(c).alias(c) for c in ("old_cnt", "old_row_num", "cnt"))))
        in_top = F.col("row_num") <= self.top
        (rank_in_window(merged, ["window_end_ms"], [F.col("cnt").desc(), F.col(self.key).asc()])
         .where(in_top | F.col("old_row_num").isNotNull())
         .select(*row, "old_cnt", "old_row_num", F.when(in_top, F.col("cnt")).alias("cnt"),
                 F.when(in_top, F.col("row_num")).alias("row_num"))
         .write.mode("overwrite").parquet(f"{self.folder}/ranked/batch_id={batch_id}"))
        max_t = max((t for t in (closed, newest) if t is not None), default=None)
        write_meta(spark, self.folder, batch_id, {"max_t": max_t, "live": live})

    def _shown(self, spark: SparkSession, batch_id: int | None, closed: int | None) -> DataFrame:
        """The rankings of open windows after a batch."""
        if batch_id is None:
            ranked = spark.createDataFrame([], self._ranked_schema)
        else:
            ranked = spark.read.schema(self._ranked_schema).parquet(f"{self.folder}/ranked/batch_id={batch_id}")
        shown = ranked.where(F.col("row_num").isNotNull())
        if closed is not None:
            shown = shown.where(F.col("window_end_ms") > closed)
        return shown.select("window_end_ms", self.key, "cnt", "row_num")

    def changes(self, spark: SparkSession) -> DataFrame:
        """``batch_id, is_add, window_end_ms, key, cnt, row_num``: all changes so far.

        Folding them by ascending ``batch_id``, retractions (``is_add`` false)
        before additions, gives every window's ranking.
        """
        ranked = spark.read.schema(T.StructType([*self._ranked_schema, T.StructField("batch_id", T.LongType())])).option(
            "basePath", f"{self.folder}/ranked").parquet(f"{self.folder}/ranked/batch_id=*")
        same = F.col("old_cnt").eqNullSafe(F.col("cnt")) & F.col("old_row_num").eqNullSafe(F.col("row_num"))
        side = lambda add, cnt, row_num: F.struct(F.lit(add).alias("is_add"), F.col(cnt).alias("cnt"),
                                                  F.col(row_num).alias("row_num"))
        sides = F.array(side(False, "old_cnt", "old_row_num"), side(True, "cnt", "row_num"))
        return ranked.where(~same).select("batch_id", "window_end_ms", self.key, F.explode(sides).alias("s")).where(
            "s.row_num IS NOT NULL").select("batch_id", "s.is_add", "window_end_ms", self.key, "s.cnt", "s.row_num")
