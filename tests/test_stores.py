"""Guarded writes to stores, tried on folders that stand in for them."""

import json
import os
from urllib.parse import quote

import pytest

from support import data_dir, spark_rows
from trendlens.plans import sensors
from trendlens.sources import stores
from trendlens.sources.replay import equal_ranges, replay
from trendlens.sources.tables import read_table, stream_table
from trendlens.streaming import jobs


class FolderStore:
    """One file for each key, with the seq and the value that it holds."""

    def __init__(self, folder, fail_on=None):
        self.folder, self.fail_on = folder, fail_on
        os.makedirs(folder, exist_ok=True)

    def upsert(self, items):
        for key, seq, value in items:
            if key == self.fail_on:
                raise RuntimeError("no connection")
            path = os.path.join(self.folder, quote(key, safe=""))
            if not os.path.exists(path) or json.load(open(path))[0] <= seq:
                with open(f"{path}.{os.getpid()}", "w") as f:
                    json.dump([seq, value], f)
                os.replace(f.name, path)

    def finished(self, rows, complete):
        with open(self.folder + ".jobs", "a") as f:
            f.write(f"{rows} {complete}\n")


def content(folder):
    return {name: json.load(open(os.path.join(folder, name))) for name in os.listdir(folder)}


def test_old_values_never_replace_newer_ones(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    write = lambda rows, **more: stores.write_to_store(
        spark.createDataFrame(rows, "key string, seq long, value string").repartition(3), lambda: FolderStore(folder, **more))
    write([("a", 5, "new"), ("b/ü", 6, "x"), ("c", 1, "c")])
    write([("a", 4, "late"), ("c", 2, "d")])
    with pytest.raises(Exception, match="no connection"):
        write([("a", 9, "newest"), ("c", 3, "e")], fail_on="c")
    write([("a", 9, "newest"), ("c", 3, "e")])
    assert content(folder) == {"a": [9, "newest"], quote("b/ü", safe=""): [6, "x"], "c": [3, "e"]}
    jobs_ended = [line.split() for line in open(folder + ".jobs")]
    assert jobs_ended[:2] + jobs_ended[-1:] == [["3", "True"], ["2", "True"], ["2", "True"]] and jobs_ended[2][1] == "False"


def test_sensor_jobs_fill_both_stores(spark, scratch_dir):
    folder, path = data_dir("sf0.001"), lambda name: os.path.join(scratch_dir, name)
    connect = lambda name: lambda: FolderStore(path(name))
    for _ in range(2):  # a repeated job changes nothing
        sensors.publish(spark, folder, connect("latest"), connect("documents"))
    wanted = {quote(field, safe=""): value for _, field, value in spark_rows(sensors.sink_hash_store(spark, folder))}
    assert {k: v for k, (_, v) in content(path("latest")).items()} == wanted
    documents = {r["doc_id"]: {"id": r["id"], "timestamps": r["timestamps"], "temps": r["temps"]}
                 for r in sensors.sink_search_index(spark, folder).collect()}
    assert {k: json.loads(v) for k, (_, v) in content(path("documents")).items()} == documents

    raw, run = read_table(spark, folder, "sensor_log"), jobs.StreamRun(path("stream"))
    replay(raw, run.source, "seq", equal_ranges(raw, "seq", 3), lambda: jobs.run_latest_temperatures(
        spark, stream_table(spark, run.source, "sensor_log", files_per_batch=None), run, connect("stream-latest")))
    assert content(path("stream-latest")) == content(path("latest"))


def test_sessions_of_a_stream_equal_those_of_the_log(spark, scratch_dir):
    """Made-up readings without late ones; the last session of the stream is still open when it ends."""
    import datetime as dt

    now = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    times = [0, 3, 17, 40, 41, 70, 84, 98, 120, 200, 203, 400]
    rows = [(i, now, f"{sensor},{t},{i}") for i, (t, sensor) in enumerate((t, s) for t in times for s in "ab"[:1 + t % 2])]
    raw = spark.createDataFrame(rows, read_table(spark, data_dir("sf0.001"), "sensor_log").schema)
    raw.coalesce(1).write.parquet(os.path.join(scratch_dir, "sensor_log.parquet"))
    run = jobs.StreamRun(os.path.join(scratch_dir, "run"))
    replay(raw, run.source, "seq", equal_ranges(raw, "seq", 4), lambda: jobs.run_sensor_sessions(
        spark, stream_table(spark, run.source, "sensor_log", files_per_batch=None), run))
    found = sorted(spark_rows(spark.read.parquet(f"{run.output}/sessions")))
    wanted = sorted(r for r in spark_rows(sensors.window_session(spark, scratch_dir)) if r[1] < 400_000_000)
    assert found == wanted and len({r[0] for r in found}) == 2
