"""Caller logic over all rows of a window, run once when event time has passed the window's end.

Rows wait in Spark's state store, in a list for each key and window.  An
event-time timer at the window's end hands the list to the logic and deletes it,
so the store holds open windows only.  The logic is free to do anything with the
rows; it sees those of one key and window at a time, which is what bounds its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trendlens.operators.windows import floor_div

#: The state store that lists and timers need; a session sets it before the stream starts.
STORE_CONF = ("spark.sql.streaming.stateStore.providerClass",
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

Logic = Callable[[tuple, pd.DataFrame], pd.DataFrame]


class ClosedWindows(StatefulProcessor):
    """Gathers the rows of each key and window, and runs the logic when the window has closed."""

    def __init__(self, logic: Logic, columns: T.StructType):
        self.logic, self.columns = logic, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.columns)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        end = int(key[-1])
        if timerValues.getCurrentWatermarkInMs() < end:
            for part in rows:
                self.rows.appendList(list(part[self.columns.names].itertuples(index=False, name=None)))
            self.handle.registerTimer(end)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = pd.DataFrame(list(self.rows.get()), columns=self.columns.names)
        self.rows.clear()
        yield self.logic(key, rows)

    def close(self) -> None:
        pass


def process_closed_windows(rows: DataFrame, keys: list[str], size_ms: int, slide_ms: int, logic: Logic,
                           output: T.StructType | str, delay: str = "0 seconds") -> DataFrame:
    """Run ``logic(key, rows)`` once for each key and window ``[E - size, E)`` of a stream after it has closed.

    ``rows`` is a stream with an event time ``ts``.  A window closes when an
    event ``delay`` past its end has been seen in an earlier micro-batch; rows
    for closed windows are dropped, and their other windows still take them.
    ``key`` holds the values of ``keys`` and then E in ms.  The frame has the
    columns of ``rows`` but ``ts``, in no fixed order of rows.
    """
    if size_ms % slide_ms:
        raise ValueError("the slide must divide the window size")
    columns = T.StructType([f for f in rows.schema.fields if f.name != "ts"])
    timed = rows.withWatermark("ts", delay)
    pane = timed.withColumn("_t", F.unix_millis("ts")).withColumn("_pane", floor_div("_t", slide_ms))
    ends = F.transform(F.sequence(F.lit(1), F.lit(size_ms // slide_ms)), lambda k: (F.col("_pane") + k) * slide_ms)
    placed = pane.select(*columns.names, F.explode(ends).alias("window_end_ms"))
    return placed.groupBy(*keys, "window_end_ms").transformWithStateInPandas(
        ClosedWindows(logic, columns), outputStructType=output, outputMode="Append", timeMode="EventTime")
