"""Extreme inputs: times far beyond any calendar, a large side file, live log files, many partitions."""

from __future__ import annotations

import os
import threading
import time

from pyspark.sql import functions as F

from tables import behavior_rows, numbered, write_tables
from trendlens.operators.windows import sliding_counts
from trendlens.plans import hot_items, relational, sensors, text
from trendlens.streaming import jobs

#: A time in seconds, and the same in microseconds and nanoseconds as a broken producer would send it.
SECOND = 1_709_510_400
FAR = [SECOND * 10 ** 6, SECOND * 10 ** 9, 2 ** 63 - 1]


def test_far_times_fail_no_job(spark, scratch_dir):
    near = [f"1,{item},3,pv,{SECOND + item}" for item in (1, 2, 2)]
    folder = write_tables(spark, scratch_dir, behavior_log=behavior_rows(near + [f"1,9,3,pv,{t}" for t in FAR]))
    parsed = hot_items.parse_user_behavior(spark, folder).collect()
    assert len(parsed) == 6 and sum(r["ts"] is None for r in parsed) == 3
    ranked = hot_items.hot_items(spark, folder).collect()
    assert {r["item_id"] for r in ranked} >= {1, 2}
    for query in (hot_items.item_window_counts, hot_items.global_sort, hot_items.item_window_activity, relational.hot_items_sql):
        assert query(spark, folder).count()


def test_far_sensor_times_fail_no_window(spark, scratch_dir):
    lines = numbered([f"probe,{t},20.5" for t in [SECOND, SECOND + 1, *FAR]])
    rows = spark.createDataFrame([(seq, line) for seq, line in lines], "seq long, line string").withColumn(
        "recv_ts", F.current_timestamp())
    rows.select("seq", "recv_ts", "line").write.parquet(os.path.join(scratch_dir, "sensor_log.parquet"))
    for query in (sensors.window_tumbling, sensors.window_sliding, sensors.window_session):
        assert any(r["cnt"] == 2 for r in query(spark, scratch_dir).collect())


def test_side_file_of_two_megabytes(spark, scratch_dir):
    side = [(i, "x" * 1000) for i in range(2100)]
    folder = write_tables(spark, scratch_dir, text_lines=numbered(["a", "b"]), side_lines=side)
    lengths = text.side_file_enrich(spark, folder).select(F.length("enriched")).collect()
    assert [r[0] for r in lengths] == [2100 * 1002 - 2 + 2 + 1 + 1] * 2


def test_fan_out_uses_the_shuffle_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        counts = sliding_counts(spark.range(10).withColumn("t", F.col("id") * 1000), ["id"], "t", 60_000, 5_000)
        assert "REPARTITION_BY_NUM" in (plan := counts._jdf.queryExecution().executedPlan().toString())
        assert any("REPARTITION_BY_NUM" in line and ", 64)" in line for line in plan.splitlines())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hot_pages_from_log_files(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    line = "192.0.2.1 - - 04/03/2024:00:{:02}:00 +0000 GET /page"
    for k, minutes in enumerate((range(0, 5), range(5, 30))):
        with open(os.path.join(logs, f"{k}.log"), "w") as f:
            f.write("\n".join(line.format(m) for m in minutes) + "\n")
    out = os.path.join(scratch_dir, "out")
    jobs.hot_pages_from_files(spark, logs, out)
    run = jobs.StreamRun(out)
    parsed = spark.read.option("basePath", f"{run.output}/parsed").parquet(f"{run.output}/parsed/batch_id=*")
    assert parsed.count() == 30
    ranked = spark.read.option("basePath", f"{run.output}/rankings").parquet(f"{run.output}/rankings/batch_id=*")
    last = ranked.agg(F.max("window_end_ms")).first()[0]
    assert last is not None and last <= 1_709_510_400_000 + 29 * 60_000  # no window that is still open


def test_hot_pages_keep_running_until_stopped(spark, scratch_dir):
    logs, out = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "out")
    os.makedirs(logs)

    def arrive(hour):
        text = "".join(f"192.0.2.1 - - 04/03/2024:{hour:02}:{m:02}:00 +0000 GET /page\n" for m in range(30))
        with open(os.path.join(logs, f".{hour}.log"), "w") as f:
            f.write(text)
        os.rename(os.path.join(logs, f".{hour}.log"), os.path.join(logs, f"{hour}.log"))

    def parsed_rows():
        parts = os.path.join(out, "output", "parsed")
        done = [d for d in os.listdir(parts) if os.path.exists(os.path.join(parts, d, "_SUCCESS"))] if os.path.isdir(parts) else []
        return sum(spark.read.parquet(os.path.join(parts, d)).count() for d in done)

    def wait_for(rows):
        end = time.monotonic() + 120
        while parsed_rows() < rows and time.monotonic() < end:
            time.sleep(0.5)
        assert parsed_rows() == rows

    arrive(1)
    job = threading.Thread(target=jobs.hot_pages_from_files, args=(spark, logs, out, "1 second"))
    job.start()
    try:
        wait_for(30)
        arrive(2)  # the job has read all there was and is still waiting
        wait_for(60)
        assert job.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join()
