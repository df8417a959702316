"""Caller logic on the closed windows of a stream."""

import datetime as dt
import os
import statistics

import pandas as pd

from trendlens.streaming.window_logic import STORE_CONF, process_closed_windows


def medians(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Logic that cannot be folded from parts: the median, and how many rows it saw."""
    return pd.DataFrame({"sensor": [key[0]], "window_end_ms": [key[1]], "median": [rows["value"].median()], "n": [len(rows)]})


def test_logic_runs_once_per_closed_window(spark, scratch_dir):
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    schema = "ts timestamp, sensor string, value double"
    # Seconds, sensor and value; each list arrives in a micro-batch of its own, with a stop between them.
    batches = [[(1, "a", 5.0), (3, "a", 1.0), (9, "b", 2.0), (4, "a", 9.0)], [(12, "a", 7.0), (8, "a", 3.0)],
               [(2, "a", 100.0), (14, "b", 4.0), (7, "b", 6.0), (31, "b", 0.0)], [(32, "a", 1.0)]]
    before = spark.conf.get(*STORE_CONF)
    spark.conf.set(*STORE_CONF)
    try:
        for rows in batches:
            at = lambda s: dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
            spark.createDataFrame([(at(s), *r) for s, *r in rows], schema).coalesce(1).write.mode("append").parquet(source)
            closed = process_closed_windows(spark.readStream.schema(schema).parquet(source), ["sensor"], 10_000, 5_000,
                                            medians, "sensor string, window_end_ms long, median double, n long")
            (closed.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(STORE_CONF[0], before)

    start = int(dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp())
    expected, latest = {}, 0
    for rows in batches:
        for s, sensor, value in rows:
            for end in (s // 5 * 5 + 5, s // 5 * 5 + 10):
                if latest < end:
                    expected.setdefault((sensor, end), []).append(value)
        latest = max(latest, *(r[0] for r in rows))
    found = spark.read.parquet(out).collect()
    assert len(found) == len({(r["sensor"], r["window_end_ms"]) for r in found})
    assert {(r["sensor"], r["window_end_ms"] // 1000 - start): (r["median"], r["n"]) for r in found} == {
        key: (statistics.median(v), len(v)) for key, v in expected.items() if key[1] <= latest}
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "rows").load()
    assert {r["key"]["window_end_ms"] // 1000 - start for r in state.collect()} == {35, 40}
