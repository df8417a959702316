"""Sink writers against fake clients, and streams stopped and resumed from their checkpoints."""

import glob
import json
import os

from support import assert_same_rows, data_dir, duck_rows, one_file_per_batch, spark_rows
from tables import numbered, write_tables
from trendlens.plans import hot_items, hot_pages, sensors, text
from trendlens.sources import sinks
from trendlens.sources.tables import read_table, stream_table
from trendlens.streaming import jobs


class FileHashClient:
    """A fake hash store for tests: each pipeline appends its HSETs to a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return FilePipeline(self.folder)


class FilePipeline:
    def __init__(self, folder):
        self.folder = folder
        self.pending = []

    def hset(self, name, key, value):
        self.pending.append([name, key, value])

    def execute(self):
        path = os.path.join(self.folder, f"hset-{os.getpid()}-{id(self)}.jsonl")
        with open(path, "a", encoding="utf-8") as out:
            for item in self.pending:
                out.write(json.dumps(item) + "\n")
        self.pending = []


def test_hash_store_writer_is_idempotent(spark, scratch_dir, tmp_path):
    folder = data_dir("sf0.001")
    fields = sensors.sink_hash_store(spark, folder)
    target = str(tmp_path)
    for _ in range(2):  # a retried job must leave the same hash
        sinks.write_hash(fields, "sens_temps", lambda: FileHashClient(target))
    store = {}
    for path in sorted(glob.glob(os.path.join(target, "*.jsonl"))):
        with open(path, encoding="utf-8") as f:
            for line in f:
                name, key, value = json.loads(line)
                store.setdefault(name, {})[key] = value
    expected = {r["field"]: r["value"] for r in fields.collect()}
    assert store == {"sens_temps": expected}


def test_search_index_bulk_bodies(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = sensors.sink_search_index(spark, folder)
    target = str(tmp_path)

    def sender_factory():
        def send(body):
            with open(os.path.join(target, f"bulk-{os.getpid()}.ndjson"), "a", encoding="utf-8") as out:
                out.write(body)
        return send

    sinks.write_search_index(docs, "sensor", "redaingdata", sender_factory,
                             source_cols=("id", "timestamps", "temps"))
    indexed = {}
    for path in glob.glob(os.path.join(target, "*.ndjson")):
        with open(path, encoding="utf-8") as f:
            lines = f.read().splitlines()
        for action, source in zip(lines[0::2], lines[1::2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == "sensor" and meta["_type"] == "redaingdata"
            indexed[meta["_id"]] = json.loads(source)
    expected = {r["doc_id"]: {"id": r["id"], "timestamps": r["timestamps"], "temps": r["temps"]}
                for r in docs.collect()}
    assert indexed == expected


def test_topic_replay_keeps_every_line_once(spark):
    folder = data_dir("odd")
    got = sorted((r["value"] is None, r["value"] or "") for r in text.sink_topic(spark, folder).collect())
    lines = sorted((r["line"] is None, r["line"] or "")
                   for r in spark.read.parquet(f"{folder}/behavior_log.parquet").collect())
    assert got == lines


def test_hot_pages_stream_resumes_after_stop(spark, scratch_dir):
    """Stopping after 4 of 10 micro-batches and resuming gives the uninterrupted result."""
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "access_log")

    one_go = jobs.StreamRun(os.path.join(scratch_dir, "one-go"))
    one_file_per_batch(raw, one_go.source, "seq", 10)
    expected = jobs.run_hot_pages_stream(spark, stream_table(spark, one_go.source, "access_log"), one_go)

    resumed = jobs.StreamRun(os.path.join(scratch_dir, "resumed"))
    one_file_per_batch(raw, resumed.source, "seq", 10, last=4)
    jobs.run_hot_pages_stream(spark, stream_table(spark, resumed.source, "access_log"), resumed)
    one_file_per_batch(raw, resumed.source, "seq", 10, first=4)
    got = jobs.run_hot_pages_stream(spark, stream_table(spark, resumed.source, "access_log"), resumed)

    assert_same_rows(spark_rows(got.final_ranking(spark)), spark_rows(expected.final_ranking(spark)), "resume")
    late_a = sorted(r["seq"] for r in got.emissions(spark, "late").collect())
    late_b = sorted(r["seq"] for r in expected.emissions(spark, "late").collect())
    assert late_a == late_b


def test_stream_with_one_line_per_batch_equals_batch_job(spark, scratch_dir):
    """With one message per micro-batch the stream meets the same watermarks as the batch job."""
    lines = ["1,10,1,pv,1704067200", "2,10,1,pv,1704067499", "3,30,3,pv,1704071000",
             "4,20,2,pv,1704067500", "5,20,2,buy,1704074000", "6,10,1,pv,1704067300"]
    from tables import behavior_rows
    folder = write_tables(spark, os.path.join(scratch_dir, "data"), behavior_log=behavior_rows(lines))
    run = jobs.StreamRun(os.path.join(scratch_dir, "stream"))
    one_file_per_batch(read_table(spark, folder, "behavior_log"), run.source, "msg_id", len(lines))
    topn = jobs.run_hot_items_stream(spark, stream_table(spark, run.source, "behavior_log"), run)
    assert_same_rows(spark_rows(topn.final_ranking(spark)), spark_rows(hot_items.hot_items(spark, folder)),
                     "stream vs batch")


def test_replayed_streams_match_reference_sql(spark):
    """Jobs that stop after every micro-batch and resume lose no message and count none twice."""
    from trendlens.streaming import stream_sql

    folder = data_dir("sf0.001")
    for job, sql in ((jobs.hot_items_topic, stream_sql.HOT_ITEMS_TOPIC_SQL), (jobs.append_stream, stream_sql.APPEND_STREAM_SQL),
                     (jobs.hot_items_by_restart, stream_sql.HOT_ITEMS_BY_RESTART_SQL)):
        assert_same_rows(spark_rows(job(spark, folder)), duck_rows(sql, folder), job.__name__)


def test_word_count_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(spark_rows(jobs.word_count_stream(spark, folder)), spark_rows(text.word_count(spark, folder)),
                     "word count stream")


def test_hot_pages_batch_job_writes_all_outputs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "pages")
    hot_pages.PAGES.run(spark, folder, out)
    ranking = spark.read.parquet(f"{out}/ranking")
    assert_same_rows(spark_rows(ranking.select("window_end_ms", "url", "cnt", "row_num")),
                     spark_rows(hot_pages.hot_pages(spark, folder)), "written ranking")
    assert spark.read.parquet(f"{out}/late").count() == hot_pages.late_side_output(spark, folder).count()
    assert spark.read.parquet(f"{out}/rejects").count() == hot_pages.access_log_rejects(spark, folder).count()


def test_retract_stream_folds_to_the_table_result(spark):
    from trendlens.plans import relational

    folder = data_dir("sf0.001")
    live = {}
    for r in relational.retract_stream(spark, folder).collect():
        row = (r["item_id"], r["window_end"], r["cnt"], r["row_num"])
        if r["is_add"]:
            live[row] = live.get(row, 0) + 1
        else:
            assert live.get(row, 0) > 0, f"retraction before addition: {row}"
            live[row] -= 1
    folded = sorted(row for row, n in live.items() for _ in range(n))
    table = sorted(tuple(r) for r in relational.hot_items_table(spark, folder)
                   .select("item_id", "window_end", "cnt", "row_num").collect())
    assert folded == table


def test_window_logic_matches_ranking(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(spark_rows(hot_items.hot_items_by_window_logic(spark, folder)),
                     spark_rows(hot_items.hot_items(spark, folder)), "window logic")


def test_windowed_aggregate_counts(spark):
    folder = data_dir("sf0.001")
    activity = {(r["window_end_ms"], r["item_id"]): r["views"]
                for r in hot_items.item_window_activity(spark, folder).where("views > 0").collect()}
    counts = {(r["window_end_ms"], r["item_id"]): r["cnt"] for r in hot_items.item_window_counts(spark, folder).collect()}
    assert activity == counts


def test_sensor_window_stream_equals_batch_when_nothing_is_late(spark, scratch_dir):
    folder = data_dir("sf0.001")
    run = jobs.StreamRun(os.path.join(scratch_dir, "sensor-windows"))
    one_file_per_batch(read_table(spark, folder, "sensor_log"), run.source, "seq", 5)
    # A watermark delay longer than the data's time span keeps every reading.
    jobs.run_sensor_windows_stream(spark, stream_table(spark, run.source, "sensor_log"), run, delay="36500 days")
    assert_same_rows(spark_rows(jobs.latest_windows(spark, run)), spark_rows(sensors.window_tumbling(spark, folder)),
                     "sensor windows")


def test_topic_records_become_behaviour_rows(spark):
    """Rows shaped like the Kafka source's output map to the raw table's columns and parse."""
    import datetime as dt

    from trendlens.sources.streams import records_to_lines, register_csv_table

    when = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # Made-up topic records: two valid messages, one with a quoted field and one empty value.
    records = spark.createDataFrame([
        (None, bytearray(b"1,10,3,pv,1709510400"), "behavior", 0, 5, when),
        (None, bytearray(b"2,11,3,buy,1709510401"), "behavior", 3, 0, when),
        (None, bytearray(b'"3",12,3,pv,1709510402'), "behavior", 3, 1, when),
        (None, bytearray(b""), "behavior", 1, 7, when),
    ], "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    lines = records_to_lines(records)
    assert [f.name for f in lines.schema.fields] == ["msg_id", "topic_part", "ingest_ts", "line"]
    table = register_csv_table(lines, "behavior_topic_test")
    got = sorted((r["msg_id"], r["item_id"], r["behavior"]) for r in spark.table("behavior_topic_test").collect())
    assert got == [(5, 10, "pv"), ((3 << 40) + 0, 11, "buy")]
    assert table.count() == 2


def test_count_window_stream_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    run = jobs.StreamRun(os.path.join(scratch_dir, "count-windows"))
    one_file_per_batch(read_table(spark, folder, "sensor_log"), run.source, "seq", 5)
    jobs.run_count_windows_stream(spark, stream_table(spark, run.source, "sensor_log"), run, size=5)
    got = spark.read.parquet(f"{run.output}/count_windows")
    assert_same_rows(spark_rows(got), spark_rows(sensors.window_count(spark, folder)), "count windows")


def test_stream_ranking_changelog_folds_to_final_ranking(spark, scratch_dir):
    folder = data_dir("sf0.001")
    run = jobs.StreamRun(os.path.join(scratch_dir, "changelog"))
    one_file_per_batch(read_table(spark, folder, "access_log"), run.source, "seq", 10)
    topn = jobs.run_hot_pages_stream(spark, stream_table(spark, run.source, "access_log"), run)
    live = {}
    for r in topn.ranking_changelog(spark).collect():
        row = (r["window_end_ms"], r["url"], r["cnt"], r["row_num"])
        if r["is_add"]:
            live[row] = live.get(row, 0) + 1
        else:
            assert live.get(row, 0) > 0, f"retraction before addition: {row}"
            live[row] -= 1
    folded = sorted(row for row, n in live.items() for _ in range(n))
    assert folded == sorted(tuple(r) for r in topn.final_ranking(spark).collect())
