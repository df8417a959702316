"""A sliding-window top-N on a stream, with late corrections and expiry.

Spark's own streaming aggregation has one lateness threshold, drops late
rows without telling, and cannot rank inside a micro-batch.  This operator
runs in ``foreachBatch`` and keeps its state under the job folder, next to
the query checkpoint:

* ``panes/batch_id=<batch>``     - the batch's counts per slide-sized pane and key, written once;
* ``meta/batch_id=<batch>.json`` - largest event time seen so far and the batches whose panes
  still reach into an open window, written last, so a batch is complete once its meta file exists.

For every micro-batch, with ``W`` the watermark before the batch (largest
earlier event time minus the delay):

1. rows of the batch count in window ``E`` if ``W`` is unknown or
   ``W < E - 1 + lateness``; a counted row whose windows all refuse it goes
   to the late output;
2. its pane counts join those of earlier batches; a window's count is the sum
   of its panes, and only windows that are emitted are ever summed up;
3. the watermark advances to the batch's largest event time minus the
   delay; every window with ``E - 1 <= W`` fires: its top N is emitted when
   it first fires and again whenever a late row corrects it;
4. windows with ``E - 1 + lateness <= W`` can no longer change; panes that only
   they hold are not read again.

``updates`` holds stretches of windows in which a key has one count, as most keys have the same
count in many windows; the rankings are taken from them, and :meth:`WindowedTopN.emissions`
gives a row for each window.  Their ``kind`` is ``fire``, ``late`` (corrected by this batch), or null for
counts that did not change but take part in a corrected ranking.

Rows of one micro-batch never make each other late.  Panes that this operator
wrote in the current run are deleted once no batch can need them.  Every output is
written to ``<output>/batch_id=<batch>`` with overwrite and batch ``n`` starts
from the meta file of the batch before, so a batch that Spark retries
after a failure rewrites exactly what it wrote before: together with the
query checkpoint this gives exactly-once results across restarts.  What a batch
reads follows the last ``size + lateness`` of event time, not the stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.windows import windows_after
from trendlens.streaming.ranking_changes import PaneLog, previous_meta, write_meta
from trendlens.streaming.storage import delete_path, run_concurrently


@dataclass
class WindowedTopN:
    """State and outputs of one streaming top-N job under ``folder``.

    The batches handed to :meth:`process` carry ``t_ms`` (event time, null
    for rows that are not valid), the key column, a boolean ``counted``
    (the row's filter, e.g. method GET) and any columns to keep in the late
    output.
    """

    folder: str
    key: str
    key_type: T.DataType
    size_ms: int
    slide_ms: int
    delay_ms: int
    lateness_ms: int
    top: int
    late_columns: tuple[str, ...] = ()
    #: Batches whose panes this instance wrote; only these are ever deleted.
    written: list = field(default_factory=list)

    @property
    def windows_per_row(self) -> int:
        return self.size_ms // self.slide_ms

    @property
    def log(self) -> PaneLog:
        return PaneLog(self.folder, self.key, self.size_ms, self.slide_ms)

    @property
    def _counts_schema(self) -> T.StructType:
        long = T.LongType()
        return T.StructType([T.StructField("first_end_ms", long), T.StructField("last_end_ms", long),
                             T.StructField(self.key, self.key_type), T.StructField("cnt", long),
                             T.StructField("kind", T.StringType())])

    def _out(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}/batch_id={batch_id}"

    def _fired(self, max_t: int | None) -> int | None:
        """End of the last window that has fired after an event at ``max_t``."""
        return None if max_t is None else max_t - self.delay_ms + 1

    # ------------------------------------------------------------ one micro-batch

    def process(self, batch: DataFrame, batch_id: int, side_writes: tuple = ()) -> None:
        """Handle one micro-batch (see the module text).

        ``side_writes`` are callables writing other outputs of the same
        micro-batch; they run together with this operator's writes.  The
        writes are independent Spark jobs, submitted concurrently from driver
        threads; the meta file is written only after all of them succeeded,
        which is what marks the batch complete.
        """
        spark, log = batch.sparkSession, self.log
        _, meta = previous_meta(spark, self.folder, batch_id)
        before = meta.get("max_t")
        fired = self._fired(before)
        closed = None if fired is None else fired - self.lateness_ms

        rows = batch.withColumn("_closed", F.lit(closed).cast("long"))
        late = rows.where(F.col("t_ms").isNotNull() & F.col("counted") & (
            windows_after("t_ms", "_closed", self.slide_ms, self.windows_per_row) == 0))
        newest, *_ = run_concurrently([
            lambda: log.append(rows, "_closed", batch_id),
            lambda: late.select(*self.late_columns).write.mode("overwrite").parquet(self._out("late", batch_id)),
            *side_writes,
        ])
        max_t = max((t for t in (before, newest) if t is not None), default=None)
        live = {int(b): end for b, end in meta.get("live", {}).items() if end > closed}
        if newest is not None:
            live[batch_id] = log.last_end(newest)
        self._emit(spark, batch_id, sorted(live), closed, fired, self._fired(max_t))
        write_meta(spark, self.folder, batch_id, {"max_t": max_t, "live": live})
        self._forget_old_panes(spark, batch_id, meta)

    def _emit(self, spark: SparkSession, batch_id: int, live: list[int], closed: int | None, fired: int | None,
              until: int | None) -> None:
        """Write the counts and rankings of windows that fire now (all open ones, if ``until`` is null) or are corrected."""
        log, path, end = self.log, self._out("updates", batch_id), lambda window: F.col(window) * self.slide_ms
        panes, kind = log.read(spark, live, self.key_type).withColumn("new", F.lit(0)), F.lit("fire")
        # Windows that fired before and still take late rows: those of the last ``lateness``.
        revises = fired is not None and self.lateness_ms > 0 and batch_id in live
        if revises:
            panes = log.read(spark, [b for b in live if b != batch_id], self.key_type).withColumn("new", F.lit(0)).unionByName(
                log.read(spark, [batch_id], self.key_type).withColumn("new", F.col("n")))
        counted = log.steady(panes, closed if revises else fired, until, new="new")
        if revises:
            first = F.lit(fired // self.slide_ms + 1)
            part = lambda start, stop: F.struct(start.alias("_at"), stop.alias("_until"))
            parts = F.array(part(F.col("_at"), F.least("_until", first)), part(F.greatest("_at", first), F.col("_until")))
            counted = counted.select(self.key, "cnt", "new", F.inline(parts)).where("_at < _until")
            kind = F.when(F.col("_at") >= first, "fire").when(F.col("new") > 0, "late")
        counted.select(end("_at").alias("first_end_ms"), (end("_until") - self.slide_ms).alias("last_end_ms"), self.key,
                       "cnt", kind.alias("kind")).write.mode("overwrite").parquet(path)
        counted = spark.read.schema(self._counts_schema).parquet(path)
        rankings = log.steady_top(counted, self.top)
        if revises:
            late = self._each_window(counted.where("kind = 'late'")).select("window_end_ms").distinct()
            # No more windows than ``lateness`` has slides.
            rankings = rankings.join(F.broadcast(late.withColumn("_late", F.lit(True))), "window_end_ms", "left").where(
                (F.col("window_end_ms") > fired) | F.col("_late")).drop("_late")
        rankings.write.mode("overwrite").parquet(self._out("rankings", batch_id))

    def _each_window(self, counted: DataFrame) -> DataFrame:
        """Stored stretches with a row for each of their windows, ``window_end_ms``."""
        ends = F.sequence("first_end_ms", "last_end_ms", F.lit(self.slide_ms).cast("long"))
        return counted.withColumn("window_end_ms", F.explode(ends))

    def _forget_old_panes(self, spark: SparkSession, batch_id: int, meta: dict) -> None:
        """Delete panes this instance wrote that neither the next batch nor a retry of this one can need."""
        for old in [b for b in self.written if b < batch_id - 1 and str(b) not in meta.get("live", {})]:
            delete_path(spark, self.log.path(old))
            self.written.remove(old)
        if batch_id not in self.written:
            self.written.append(batch_id)

    # ------------------------------------------------------------ end of input

    def finish(self, spark: SparkSession) -> None:
        """Fire every window still waiting for the watermark, as at the end of a bounded input."""
        last, meta = previous_meta(spark, self.folder, 1 << 62)
        if last is not None:
            self._emit(spark, last + 1, sorted(map(int, meta["live"])), None, self._fired(meta["max_t"]), None)

    # ------------------------------------------------------------ reading the outputs

    def emissions(self, spark: SparkSession, kind: str) -> DataFrame:
        """All rows written to one output (``rankings``, ``updates``, ``late``), with ``batch_id``; updates for each window."""
        rows = spark.read.option("basePath", f"{self.folder}/{kind}").parquet(f"{self.folder}/{kind}/batch_id=*")
        if kind != "updates":
            return rows
        return self._each_window(rows.where("kind IS NOT NULL")).select("window_end_ms", self.key, "cnt", "kind", "batch_id")

    def final_ranking(self, spark: SparkSession) -> DataFrame:
        """Each window's latest emitted ranking."""
        rankings = self.emissions(spark, "rankings")
        latest = rankings.groupBy("window_end_ms").agg(F.max("batch_id").alias("batch_id"))
        return rankings.join(latest, ["window_end_ms", "batch_id"]).select(
            "window_end_ms", self.key, "cnt", "row_num")

    def ranking_changelog(self, spark: SparkSession) -> DataFrame:
        """The emitted rankings as additions and retractions, in fold order.

        Each emission of a window is compared with the window's previous
        emission: rows that left (or changed count or rank) are retracted,
        new rows are added.  Rows are ordered by window, batch, retractions
        before additions; folding them leaves :meth:`final_ranking`.
        """
        rankings = self.emissions(spark, "rankings")
        row = ["window_end_ms", self.key, "cnt", "row_num"]
        versions = rankings.select("window_end_ms", "batch_id").distinct().withColumn(
            "prev_batch", F.lag("batch_id").over(Window.partitionBy("window_end_ms").orderBy("batch_id")))
        current = rankings.join(versions, ["window_end_ms", "batch_id"])
        previous = rankings.withColumnRenamed("batch_id", "prev_batch")
        added = current.join(previous, [*row, "prev_batch"], "left_anti").select(
            "batch_id", F.lit(True).alias("is_add"), *row)
        before = versions.where(F.col("prev_batch").isNotNull()).join(previous, ["window_end_ms", "prev_batch"])
        removed = before.join(rankings, [*row, "batch_id"], "left_anti").select(
            "batch_id", F.lit(False).alias("is_add"), *row)
        return added.unionByName(removed).orderBy("window_end_ms", "batch_id", "is_add", "row_num")

