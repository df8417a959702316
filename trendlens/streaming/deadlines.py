"""Deadlines watched on a stream: an alert for each that passes before anything settles its order.

Time is the largest event time that has arrived.  A micro-batch opens its new
deadlines, drops those that are settled, and judges those that time has reached.

* ``settled/batch_id=<batch>`` holds the first settlement of each order in the batch.  A
  payment can arrive before its order, so new deadlines are compared with
  all of these; deadlines that were already open only with those of the batch.
* ``deadlines/batch_id=<batch>`` holds what is left, marked ``missed`` or still open.  The
  open ones are the state of the next batch, and a judged deadline is in no later one.
* ``late/batch_id=<batch>`` holds the orders that came after their own deadline had passed.

``meta/batch_id=<batch>.json`` is written last and marks the batch complete.  A batch that
Spark repeats after a failure starts from the same earlier state and overwrites its own
files, so a stop at any point neither loses nor repeats an alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.streaming.ranking_changes import previous_meta, write_meta
from trendlens.streaming.storage import run_concurrently

DEADLINES = "order_id BIGINT, due_s BIGINT, missed BOOLEAN"
SETTLED = "order_id BIGINT, settled_s BIGINT"


@dataclass(frozen=True)
class Deadlines:
    """Order deadlines under ``folder``, opened by ``opens`` events and settled by ``settles`` events in time.

    ``remember_s`` bounds the settlements that new deadlines are compared with
    to those of batches whose last event lies that near; without it none is
    forgotten, and that part of a batch's work grows with the age of the stream.
    """

    folder: str
    opens: str = "create"
    settles: tuple[str, ...] = ("pay", "cancel")
    remember_s: int | None = None

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Take one micro-batch of typed order events."""
        spark = events.sparkSession
        previous, meta = previous_meta(spark, self.folder, batch_id)
        before, settled_in = meta.get("now_s"), {int(b): s for b, s in meta.get("settled_in", {}).items()}
        newest = events.agg(F.max("ts_s")).first()[0]
        now = max((s for s in (before, newest) if s is not None), default=None)
        if newest is not None:
            settled_in[batch_id] = newest
        if self.remember_s is not None and now is not None:
            settled_in = {b: s for b, s in settled_in.items() if s >= now - self.remember_s}

        opened = events.where((F.col("event") == self.opens) & F.col("due_s").isNotNull())
        passed = F.lit(False) if before is None else F.col("due_s") <= before
        settled = events.where(F.col("event").isin(*self.settles)).groupBy("order_id").agg(F.min("ts_s").alias("settled_s"))
        run_concurrently([
            lambda: settled.write.mode("overwrite").parquet(self._path("settled", batch_id)),
            lambda: opened.where(passed).write.mode("overwrite").parquet(self._path("late", batch_id))])

        new = opened.where(~passed).select("order_id", "due_s").distinct()
        left = self._unsettled(new, sorted(settled_in)).unionByName(
            self._unsettled(self._open(spark, previous), [batch_id])).distinct()
        reached = F.lit(False) if now is None else F.col("due_s") <= now
        left.withColumn("missed", reached).write.mode("overwrite").parquet(self._path("deadlines", batch_id))
        write_meta(spark, self.folder, batch_id, {"now_s": now, "settled_in": settled_in})

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/batch_id={batch_id}"

    def _open(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """Deadlines that a batch left open."""
        if batch_id is None:
            return spark.createDataFrame([], "order_id BIGINT, due_s BIGINT")
        return spark.read.schema(DEADLINES).parquet(self._path("deadlines", batch_id)).where("NOT missed").drop("missed")

    def _unsettled(self, deadlines: DataFrame, batches: list[int]) -> DataFrame:
        """``deadlines`` without those that a settlement of the given batches met in time."""
        if not batches:
            return deadlines
        settled = deadlines.sparkSession.read.schema(SETTLED).parquet(*(self._path("settled", b) for b in batches))
        in_time = (deadlines["order_id"] == settled["order_id"]) & (settled["settled_s"] <= deadlines["due_s"])
        # Settlements grow with the stream; a broadcast would collect them in the driver.
        return deadlines.join(settled.hint("merge"), in_time, "left_anti")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """``batch_id, order_id, due_s``: every missed deadline, with the batch that raised the alert."""
        return self._all(spark, "deadlines", DEADLINES).where("missed").select("batch_id", "order_id", "due_s")

    def late_orders(self, spark: SparkSession) -> DataFrame:
        """``batch_id`` and the order events that arrived after their deadline had passed."""
        return self._all(spark, "late", "seq BIGINT, recv_ts TIMESTAMP, order_id BIGINT, user_id BIGINT, item_id BIGINT, "
                                        "event STRING, ts_s BIGINT, due_s BIGINT")

    def _all(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        return spark.read.schema(f"{columns}, batch_id BIGINT").option("basePath", f"{self.folder}/{name}").parquet(
            f"{self.folder}/{name}/batch_id=*")
