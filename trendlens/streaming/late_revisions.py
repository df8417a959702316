"""A top-N per sliding window on a stream, revised once for every late row.

A row that arrives before the watermark reaches a window's end is on time there;
for a while after that it is late and corrects the window; then it is dropped.
The watermark a row meets comes from all rows before it, so neither the borders
of micro-batches nor stops between them change a result.

All on-time rows of a window arrive before its first late one.  A window's first
ranking (revision 0) is therefore final when the watermark passes its end, and is
taken from a log of pane counts then.  Every late row carries the count that its
key has from then on: on-time count, earlier late rows, and its place among those
of the micro-batch, all found by joins and window functions.  Counts only grow, so

- a late row can change a ranking only if its count reaches the last place shown;
- a key that left the ranking returns only with a late row of its own.

The few rows that pass the first test are folded in arrival order into the N rows
shown.  That step streams through sorted rows and holds N rows at a time.

State and progress are kept as described in :mod:`trendlens.streaming.ranking_changes`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.watermark import prior_max
from trendlens.operators.windows import first_accepted, floor_div
from trendlens.streaming.ranking_changes import PaneLog, previous_meta, write_meta

#: Revision of rows that earlier micro-batches have shown.
SHOWN = -1


def fold_late_rows(top: int, names: list[str]):
    """Arrow step over rows sorted by window and revision: the changes of each revision, and the rows shown last.

    Rows with a row_num are shown before the late rows; those of revision 0 are
    new.  Rows shown last have revision ``SHOWN`` and no ``is_add``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, ranking = None, []

        def last() -> list[tuple]:
            return [(end, SHOWN, None, key, cnt, i) for i, (key, cnt) in enumerate(ranking, 1)]

        for batch in batches:
            out: list[tuple] = []
            for window, revision, key, cnt, row_num in zip(*(c.to_pylist() for c in batch.columns)):
                if window != end:
                    out += last()
                    end, ranking = window, []
                if row_num is not None:
                    ranking.append((key, cnt))
                    if revision == 0:
                        out.append((end, 0, True, key, cnt, row_num))
                    continue
                others = [r for r in ranking if r[0] != key]
                after = sorted([*others, (key, cnt)], key=lambda r: (-r[1], r[0]))[:top]
                old, new = (set((*r, i) for i, r in enumerate(x, 1)) for x in (ranking, after))
                out += [(end, revision, False, *r) for r in old - new] + [(end, revision, True, *r) for r in new - old]
                ranking = after
            yield as_batch(out, batch)
        if end is not None:
            yield as_batch(last(), batch)

    def as_batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.bool_(), like.column(2).type, pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


@dataclass(frozen=True)
class LateRevisions:
    """Rankings and their revisions for batches of ``seq, t_ms, key, counted``.

    ``seq`` is the unique arrival order; ``t_ms`` is null for invalid rows.
    """

    folder: str
    key: str
    key_type: T.DataType
    size_ms: int
    slide_ms: int
    delay_ms: int
    lateness_ms: int
    top: int

    @property
    def log(self) -> PaneLog:
        return PaneLog(self.folder, self.key, self.size_ms, self.slide_ms)

    @property
    def _schema(self) -> T.StructType:
        long = T.LongType()
        return T.StructType([T.StructField("window_end_ms", long), T.StructField("revision", long),
                             T.StructField("is_add", T.BooleanType()), T.StructField(self.key, self.key_type),
                             T.StructField("cnt", long), T.StructField("row_num", long)])

    def _path(self, kind: str, batch_id: int | str) -> str:
        return f"{self.folder}/{kind}/batch_id={batch_id}"

    def passed(self, max_t: int | None) -> int | None:
        """End of the last window that takes no on-time row after an event at ``max_t``."""
        return None if max_t is None else max_t - self.delay_ms + 1

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch, rank the windows that it completes and revise those that it corrects."""
        spark, log, window = batch.sparkSession, self.log, "window_end_ms"
        previous, meta = previous_meta(spark, self.folder, batch_id)
        before = meta.get("max_t")
        done = self.passed(before)
        closed = None if done is None else done - self.lateness_ms

        rows = prior_max(batch, "seq", "t_ms", "prior_ms", order_source=batch.select("seq")).where("t_ms IS NOT NULL")
        met = F.greatest(F.col("prior_ms"), F.lit(before).cast("long")) - F.lit(self.delay_ms - 1)
        rows.select("seq", self.key, "t_ms", "counted", met.alias("passed")).write.mode("overwrite").parquet(
            self._path("rows", batch_id))
        rows = spark.read.parquet(self._path("rows", batch_id))
        newest = log.append(rows, "passed", batch_id)
        max_t = max((t for t in (before, newest) if t is not None), default=None)
        now = self.passed(max_t)
        live = {int(b): end for b, end in meta.get("live", {}).items() if closed is None or end > closed}
        earlier = sorted(live)
        if newest is not None:
            live[batch_id] = log.last_end(newest)
        panes = log.read(spark, sorted(live), self.key_type)

        self._late_rows(spark, rows, panes, earlier, closed, now).write.mode("overwrite").parquet(self._path("late", batch_id))
        late = spark.read.parquet(self._path("late", batch_id))

        first = log.top(panes, self.top, done, now).withColumn("revision", F.lit(0).cast("long"))
        shown = self._read(spark, [] if previous is None else [previous]).where("is_add IS NULL")
        if closed is not None:
            shown = shown.where(F.col(window) > closed)
        columns = [window, "revision", self.key, "cnt", "row_num"]
        ranked = first.select(columns).unionByName(shown.select(columns))
        late = late.withColumn("row_num", F.lit(None).cast("long")).select(columns)
        # The rows shown come first in a window.  The last of them has the least count that can change the
        # ranking; any count can while it is not full.
        order = ["revision", "row_num"]
        least = F.max(F.when(F.col("row_num") == self.top, F.col("cnt"))).over(Window.partitionBy(window).orderBy(*order))
        (ranked.unionByName(late).repartition(window).withColumn("least", least)
         .where("row_num IS NOT NULL OR least IS NULL OR cnt >= least").select(columns)
         .sortWithinPartitions(window, *order).mapInArrow(fold_late_rows(self.top, self._schema.names), self._schema)
         .write.mode("overwrite").parquet(self._path("revisions", batch_id)))
        write_meta(spark, self.folder, batch_id, {"max_t": max_t, "live": live})

    def _late_rows(self, spark: SparkSession, rows: DataFrame, panes: DataFrame, earlier: list[int],
                   closed: int | None, now: int | None) -> DataFrame:
        """``window_end_ms, revision, key, cnt`` for every late row and window: the key's count from then on."""
        window, pair = "window_end_ms", ["window_end_ms", self.key]
        rows = rows.where("counted AND passed IS NOT NULL").withColumn("closed", F.col("passed") - self.lateness_ms)
        low = first_accepted("t_ms", "closed", self.slide_ms)
        high = F.least(first_accepted("t_ms", "passed", self.slide_ms) - 1, F.lit(self.log.windows))
        pane = floor_div("t_ms", self.slide_ms)
        spans = rows.withColumns({"low": low, "high": high}).where("low <= high").select(
            "seq", self.key, (pane + F.col("low")).alias("_from"), (pane + F.col("high")).alias("_to"))
        late = spans.select("seq", self.key, F.explode(F.sequence("_from", "_to")).alias("window")).select(
            "seq", self.key, (F.col("window") * self.slide_ms).alias(window))
        # A page is in 120 windows and late in a few of them, so only those of its counts are written out.
        on_time = self.log.counts(panes, closed, now, spans.select(self.key, "_from", "_to").distinct())
        schema = T.StructType([f for f in self._schema if f.name in pair])
        seen = (spark.read.schema(schema).parquet(*(self._path("late", b) for b in earlier)) if earlier
                else spark.createDataFrame([], schema))
        by_key = seen.groupBy(*pair).agg(F.count(F.lit(1)).alias("seen"))
        by_window = seen.groupBy(window).agg(F.count(F.lit(1)).alias("revisions"))
        place = lambda keys, *order: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        zero = lambda name: F.coalesce(name, F.lit(0))
        # Late rows grow with the log.  Written files understate their size, so these joins say that they must
        # not be broadcast: that would collect them in the driver.
        counted = (late.withColumn("nth_of_key", place(pair, "seq"))
                   .join(on_time.hint("merge"), pair, "left").join(by_key.hint("merge"), pair, "left")
                   .select("seq", *pair, (zero("cnt") + zero("seen") + F.col("nth_of_key")).alias("cnt")))
        return (counted.withColumn("nth", place([window], "seq", "cnt")).join(by_window.hint("merge"), window, "left")
                .select(window, (zero("revisions") + F.col("nth")).alias("revision"), self.key, "cnt"))

    def _read(self, spark: SparkSession, batches: list[int]) -> DataFrame:
        if not batches:
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(*(self._path("revisions", b) for b in batches))

    def finish(self, spark: SparkSession) -> None:
        """At the end of the log, rank the windows whose end the watermark has not reached."""
        last, meta = previous_meta(spark, self.folder, 1 << 62)
        if last is None:
            return
        panes = self.log.read(spark, sorted(map(int, meta["live"])), self.key_type)
        waiting = self.log.top(panes, self.top, self.passed(meta["max_t"]))
        (waiting.withColumns({"revision": F.lit(0).cast("long"), "is_add": F.lit(True)}).select(*self._schema.names)
         .write.mode("overwrite").parquet(self._path("revisions", last + 1)))

    def changes(self, spark: SparkSession) -> DataFrame:
        """``window_end_ms, revision, is_add, key, cnt, row_num``: all changes so far.

        Folding them by ascending revision, retractions before additions, gives
        every window's ranking.
        """
        return spark.read.schema(self._schema).parquet(self._path("revisions", "*")).where("is_add IS NOT NULL")
