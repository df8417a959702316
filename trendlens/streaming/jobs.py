"""Continuous forms of the jobs, restartable from their checkpoints.

Each job is a Structured Streaming query over raw lines.  Sources are
anything that yields the raw table's columns: a topic (see
:mod:`trendlens.sources.streams`) in production, or a folder that a table is
replayed to range by range (:mod:`trendlens.sources.replay`) for bounded runs.  The query checkpoint keeps source progress; stateful jobs keep
their own state next to it (see :mod:`trendlens.streaming.windowed_topn`) or
in Spark's state store.

The functions taking ``(spark, data_dir)`` replay a table through the job in
a fixed number of micro-batches, stopping after each and resuming from the
checkpoint, and return the job's final output, so the continuous form can be
checked against the batch form.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions import parsing
from trendlens.functions.text import space_tokens
from trendlens.operators.ordering import numbered
from trendlens.operators.windows import floor_div
from trendlens.plans.sensors import SELECTED_SENSOR, latest_values, reading_stats
from trendlens.session import new_work_dir, prepare
from trendlens.sources.log_file import log_lines
from trendlens.sources.replay import equal_ranges, replay
from trendlens.sources.stores import Store, write_to_store
from trendlens.sources.streams import kafka_lines, socket_lines, text_file_lines
from trendlens.sources.tables import read_table, stream_table
from trendlens.streaming.deadlines import Deadlines
from trendlens.streaming.late_revisions import LateRevisions
from trendlens.streaming.ledger import BatchLedger
from trendlens.streaming.ranking_changes import RankingChanges
from trendlens.streaming.storage import run_concurrently
from trendlens.streaming.windowed_topn import WindowedTopN

#: Micro-batches a bounded replay is cut into.
REPLAY_BATCHES = 10


@dataclass
class StreamRun:
    """Folders of one streaming job (replayed source, checkpoint and outputs), and how long it runs.

    With ``every``, such as ``"5 seconds"``, the job keeps running and starts a micro-batch that often, until
    its query is stopped.  Without it, the job ends when its source has nothing left.
    """

    root: str
    every: str | None = None

    @property
    def source(self) -> str:
        return f"{self.root}/source"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def _run(writer, run: StreamRun) -> None:
    """Run a stream writer from the job's checkpoint until it is stopped, or drained if ``run`` has no interval."""
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    writer.option("checkpointLocation", run.checkpoint).trigger(**trigger).start().awaitTermination()


def _replay(spark: SparkSession, data_dir: str, table: str, column: str, batches: int, run: StreamRun,
            job: Callable[[DataFrame], object]) -> None:
    """Run ``job`` on a stream of the table, in ``batches`` micro-batches by ranges of ``column``."""
    raw = read_table(spark, data_dir, table)
    replay(raw, run.source, column, equal_ranges(raw, column, batches),
           lambda: job(stream_table(spark, run.source, table, files_per_batch=None)))


# ---------------------------------------------------------------- hot pages

def hot_pages_topn(folder: str) -> WindowedTopN:
    return WindowedTopN(folder=folder, key="url", key_type=T.StringType(), size_ms=600_000, slide_ms=5_000,
                        delay_ms=1_000, lateness_ms=60_000, top=3,
                        late_columns=("seq", "ip", "user_id", "ts", "method", "url"))


def run_hot_pages_stream(spark: SparkSession, lines: DataFrame, run: StreamRun, ended: bool = True,
                         topn: WindowedTopN | None = None) -> WindowedTopN:
    """Process a stream of ``seq, line`` log lines until it is drained.

    Lines without ``seq`` are numbered within their micro-batch.  ``ended``
    says that no more lines will follow, so open windows are ranked too.  A
    ``topn`` that an earlier call returned goes on deleting its old state.

    One pass feeds four sinks per micro-batch: parsed rows, rejected lines,
    count updates, late rows and rankings.
    """
    topn = topn or hot_pages_topn(run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if "seq" not in batch.columns:
            batch = batch.withColumn("seq", F.monotonically_increasing_id())
        path, valid = f"{run.output}/parsed/batch_id={batch_id}", parsing.parse_access_log(batch)
        run_concurrently([
            lambda: valid.write.mode("overwrite").parquet(path),
            lambda: parsing.access_log_rejects(batch).write.mode("overwrite").parquet(f"{run.output}/rejects/batch_id={batch_id}"),
        ])
        # The stored rows are read back in place of a cache: each later step takes only its columns.
        rows = batch.sparkSession.read.schema(valid.schema).parquet(path)
        topn.process(rows.withColumns({"t_ms": F.unix_millis("ts"), "counted": F.col("method") == F.lit("GET")}), batch_id)

    _run(lines.writeStream.foreachBatch(handle), run)
    if ended:
        topn.finish(spark)
    return topn


def _replayed_pages(spark: SparkSession, data_dir: str, batches: int) -> tuple[StreamRun, WindowedTopN]:
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "hot-pages-stream"))
    topn = hot_pages_topn(run.output)
    _replay(spark, data_dir, "access_log", "seq", batches, run,
            lambda lines: run_hot_pages_stream(spark, lines, run, ended=False, topn=topn))
    topn.finish(spark)
    return run, topn


def hot_pages_stream(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Final hot pages ranking of the log replayed as a stream of ``batches`` micro-batches."""
    _, topn = _replayed_pages(spark, data_dir, batches)
    return topn.final_ranking(spark)


def page_count_updates(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Every window count the stream emitted: on firing, then per late correction."""
    _, topn = _replayed_pages(spark, data_dir, batches)
    return topn.emissions(spark, "updates").select("batch_id", "window_end_ms", "url", "cnt", "kind")


def topn_revisable(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Every ranking the stream emitted, including re-rankings after late rows."""
    _, topn = _replayed_pages(spark, data_dir, batches)
    return topn.emissions(spark, "rankings").select("batch_id", "window_end_ms", "url", "cnt", "row_num")


def sink_multi_output(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Rows each of the hot pages stream's sinks received, per micro-batch."""
    _, topn = _replayed_pages(spark, data_dir, batches)
    parts = []
    for sink in ("parsed", "rejects", "updates", "late", "rankings"):
        parts.append(topn.emissions(spark, sink).groupBy("batch_id").count().select(
            F.lit(sink).alias("sink"), "batch_id", F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def page_revisions(folder: str) -> LateRevisions:
    return LateRevisions(folder, "url", T.StringType(), size_ms=600_000, slide_ms=5_000, delay_ms=1_000,
                         lateness_ms=60_000, top=3)


def run_hot_pages_revisions(spark: SparkSession, lines: DataFrame, run: StreamRun, ended: bool = True) -> LateRevisions:
    """Rank the pages of a stream of ``seq, line`` log lines, and again for every late request, until it is drained.

    ``ended`` says that no more lines will follow, so open windows are ranked too.
    """
    pages = page_revisions(run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages.process(parsing.request_event_ms(batch).withColumn("counted", F.col("method") == F.lit("GET")), batch_id)

    _run(lines.writeStream.foreachBatch(handle), run)
    if ended:
        pages.finish(spark)
    return pages


def hot_pages_changelog(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Every change of the hot pages rankings: revision 0 of each window, then one revision per late request.

    ``is_add`` false takes back a row that an earlier revision showed.
    """
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "hot-pages-revisions"))
    _replay(spark, data_dir, "access_log", "seq", batches, run,
            lambda lines: run_hot_pages_revisions(spark, lines, run, ended=False))
    pages = page_revisions(run.output)
    pages.finish(spark)
    return pages.changes(spark)


# ---------------------------------------------------------------- hot items

def hot_items_topn(folder: str) -> WindowedTopN:
    # A window closes when a message at or after its end arrives: watermark = max - 1 ms, no lateness.
    return WindowedTopN(folder=folder, key="item_id", key_type=T.LongType(), size_ms=3_600_000,
                        slide_ms=300_000, delay_ms=1, lateness_ms=0, top=5,
                        late_columns=("msg_id", "item_id", "ts_s"))


def run_hot_items_stream(spark: SparkSession, messages: DataFrame, run: StreamRun, ended: bool = True,
                         topn: WindowedTopN | None = None) -> WindowedTopN:
    """Process a stream of behaviour messages (``msg_id, ..., line``) until it is drained.

    ``ended`` says that no more messages will follow, so open windows are ranked too.
    A ``topn`` that an earlier call returned goes on deleting its old state.
    """
    topn = topn or hot_items_topn(run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = parsing.classify_behavior(batch).persist()
        rejects = classified.where(F.col("reason").isNotNull()).select("msg_id", "line", "reason")
        rows = classified.select(
            "msg_id", "item_id", "ts_s",
            F.when(F.col("reason").isNull(), parsing.epoch_ms(F.col("ts_s"))).alias("t_ms"),
            (F.col("behavior") == F.lit("pv")).alias("counted"))
        topn.process(rows, batch_id, side_writes=(
            lambda: rejects.write.mode("overwrite").parquet(f"{run.output}/rejects/batch_id={batch_id}"),
        ))
        classified.unpersist()

    _run(messages.writeStream.foreachBatch(handle), run)
    if ended:
        topn.finish(spark)
    return topn


def hot_items_topic(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Final hot items ranking of the behaviour topic replayed in ``batches`` micro-batches."""
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "hot-items-topic"))
    topn = hot_items_topn(run.output)
    _replay(spark, data_dir, "behavior_log", "msg_id", batches, run,
            lambda messages: run_hot_items_stream(spark, messages, run, ended=False, topn=topn))
    topn.finish(spark)
    return topn.final_ranking(spark)


def hot_items_by_restart(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """The hot items ranking with the stop after which each window was first published.

    The job stops whenever the messages of another ``hours`` of arrival time
    are read, and resumes from its checkpoint.  ``restart_point`` is null for
    windows that only the end of the log closes.
    """
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "hot-items-restarts"))
    topn = hot_items_topn(run.output)
    published = _replay_by_arrival(spark, data_dir, hours, run,
                                   lambda messages: run_hot_items_stream(spark, messages, run, ended=False, topn=topn))
    topn.finish(spark)
    return topn.emissions(spark, "rankings").select(
        "window_end_ms", "item_id", "cnt", "row_num", published.alias("restart_point"))


def _replay_by_arrival(spark: SparkSession, data_dir: str, hours: int, run: StreamRun, job: Callable[[DataFrame], object],
                       table: str = "behavior_log", arrival: str = "ingest_ts") -> Column:
    """Run ``job`` on a topic, one micro-batch for each ``hours`` of arrival time that hold messages.

    Returns the end of a micro-batch's time as an expression of ``batch_id``.
    """
    raw, width = read_table(spark, data_dir, table), hours * 3600
    last = (floor_div(f"unix_seconds({arrival})", width) + 1) * width
    ends = sorted(r[0] for r in raw.select(last).distinct().collect())
    time = lambda seconds: F.timestamp_seconds(F.lit(seconds))
    replay(raw, run.source, arrival, [(time(end - width), time(end)) for end in ends],
           lambda: job(stream_table(spark, run.source, table, files_per_batch=None)))
    return F.get(F.array(*map(time, ends)), F.col("batch_id")) if ends else F.lit(None).cast("timestamp")


def topic_ledger(folder: str) -> BatchLedger:
    return BatchLedger(folder, ("valid", "rejected", "late_views", "windows_closed"))


def run_topic_outputs(spark: SparkSession, messages: DataFrame, run: StreamRun) -> BatchLedger:
    """Typed rows, rejects, late views and the rankings of closed windows, visible together for each micro-batch."""
    ledger, topn = topic_ledger(run.output), hot_items_topn(run.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = parsing.classify_behavior(batch).persist()
        path = lambda name: f"{run.output}/{name}/batch_id={batch_id}"
        valid = F.col("reason").isNull()
        typed = classified.where(valid).select("msg_id", "user_id", "item_id", "category_id", "behavior",
                                               parsing.event_time(F.col("ts_s")).alias("ts"))
        rejects = classified.where(~valid).select("msg_id", "line", "reason")
        rows = classified.select("msg_id", "item_id", "ts_s", F.when(valid, parsing.epoch_ms(F.col("ts_s"))).alias("t_ms"),
                                 (F.col("behavior") == F.lit("pv")).alias("counted"))
        topn.process(rows, batch_id, side_writes=(lambda: typed.write.mode("overwrite").parquet(path("typed")),
                                                  lambda: rejects.write.mode("overwrite").parquet(path("rejects"))))
        classified.unpersist()
        count = lambda name: spark.read.parquet(path(name)).count()
        ledger.commit(spark, batch_id, {
            "valid": count("typed"), "rejected": count("rejects"), "late_views": count("late"),
            "windows_closed": spark.read.parquet(path("rankings")).where("row_num = 1").count()})

    _run(messages.writeStream.foreachBatch(handle), run)
    return ledger


def topic_batch_ledger(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """What each micro-batch of the behaviour topic put into its four outputs, one record per batch.

    The job stops after every ``hours`` of arrival time and resumes from its checkpoint.
    """
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "topic-outputs"))
    batch_end = _replay_by_arrival(spark, data_dir, hours, run, lambda messages: run_topic_outputs(spark, messages, run))
    ledger = topic_ledger(run.output)
    return ledger.records(spark).select(batch_end.alias("batch_end"), *ledger.figures)


def run_hot_items_changes(spark: SparkSession, messages: DataFrame, run: StreamRun) -> RankingChanges:
    """Keep the top 5 items of every window current, open ones too, until the stream is drained."""
    ranking = RankingChanges(run.output, "item_id", T.LongType(), size_ms=3_600_000, slide_ms=300_000, top=5)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept, as the filter on a row's windows would parse its line again for each use of the time.
        rows = parsing.behavior_event_ms(batch).select(
            "item_id", "t_ms", (F.col("behavior") == F.lit("pv")).alias("counted")).persist()
        ranking.process(rows, batch_id)
        rows.unpersist()

    _run(messages.writeStream.foreachBatch(handle), run)
    return ranking


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the hot items rankings while the topic runs, in micro-batches of an hour of arrival time.

    The job stops after every micro-batch and resumes from its checkpoint.
    ``is_add`` false takes back a row added by an earlier batch.
    """
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "hot-items-changes"))
    batch_end = _replay_by_arrival(spark, data_dir, 1, run, lambda messages: run_hot_items_changes(spark, messages, run))
    changes = RankingChanges(run.output, "item_id", T.LongType(), size_ms=3_600_000, slide_ms=300_000, top=5).changes(spark)
    return changes.select(batch_end.alias("batch_end"), "is_add", "item_id",
                          F.timestamp_millis("window_end_ms").alias("window_end"), "cnt", "row_num")


# ---------------------------------------------------------------- orders

def run_order_deadlines(spark: SparkSession, messages: DataFrame, run: StreamRun,
                        remember_s: int | None = None) -> Deadlines:
    """Raise an alert for every order that is neither paid nor cancelled by its deadline, until the stream is drained.

    Orders that arrive after their deadline has passed, and invalid lines, have their own outputs.
    """
    deadlines = Deadlines(run.output, remember_s=remember_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = parsing.classify_order(batch).persist()
        classified.where(F.col("reason").isNotNull()).select("seq", "line", "reason").write.mode("overwrite").parquet(
            f"{run.output}/rejects/batch_id={batch_id}")
        deadlines.process(classified.where(F.col("reason").isNull()).drop("line", "reason"), batch_id)
        classified.unpersist()

    _run(messages.writeStream.foreachBatch(handle), run)
    return deadlines


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders neither paid nor cancelled by their deadline, with the end of the hour of arrival that raised the alert.

    The job stops after every hour of arrival time and resumes from its checkpoint.
    """
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "order-deadlines"))
    batch_end = _replay_by_arrival(spark, data_dir, 1, run, lambda messages: run_order_deadlines(spark, messages, run),
                                   "order_log", "recv_ts")
    return Deadlines(run.output).alerts(spark).select("order_id", "due_s", batch_end.alias("raised_at"))


# ---------------------------------------------------------------- word counts

def run_word_count_stream(spark: SparkSession, lines: DataFrame, run: StreamRun) -> None:
    """Running word counts in Spark's state store; changed counts go to the sink per micro-batch."""
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{run.output}/counts/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(handle), run)


def latest_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each word's count in the latest micro-batch that changed it."""
    changes = spark.read.option("basePath", f"{run.output}/counts").parquet(f"{run.output}/counts/batch_id=*")
    latest = changes.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
    return latest


def word_count_stream(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Word counts after replaying ``text_lines`` as a stream."""
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "word-count-stream"))
    _replay(spark, data_dir, "text_lines", "line_id", batches, run, lambda lines: run_word_count_stream(spark, lines, run))
    return latest_counts(spark, run)


# ---------------------------------------------------------------- insert-only selection

def run_sensor_selection(spark: SparkSession, lines: DataFrame, run: StreamRun, sensor: str = SELECTED_SENSOR) -> None:
    """Readings of one sensor, appended insert-only to a Parquet sink (exactly once via the checkpoint)."""
    readings = parsing.parse_sensor_reading(lines)
    chosen = readings.where(F.col("id") == F.lit(sensor)).select("seq", "id", "temperature")
    _run(chosen.writeStream.outputMode("append").format("parquet")
         .option("path", f"{run.output}/selection"), run)


def append_stream(spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """The sensor selection run on the readings replayed as a stream."""
    prepare(spark)
    run = StreamRun(new_work_dir(spark, "append-stream"))
    _replay(spark, data_dir, "sensor_log", "seq", batches, run, lambda lines: run_sensor_selection(spark, lines, run))
    return spark.read.parquet(f"{run.output}/selection")


# ---------------------------------------------------------------- sensor windows

def run_sensor_windows_stream(spark: SparkSession, lines: DataFrame, run: StreamRun, size: str = "15 seconds",
                              slide: str | None = None, delay: str = "1 minute", arrival_time: bool = False) -> None:
    """Windowed sensor statistics on a stream, in Spark's state store.

    Event time is ``ts_s``, or with ``arrival_time`` the moment each reading
    is processed; readings more than ``delay`` behind the largest time seen
    are dropped by the watermark and window state is evicted once the
    watermark passes the window end.  Changed windows go to the sink after
    each micro-batch (update mode), so the sink always holds every window's
    latest statistics.
    """
    readings = parsing.parse_sensor_reading(lines).withColumn(
        "event_ts", F.current_timestamp() if arrival_time else parsing.event_time(F.col("ts_s")))
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    stats = (readings.withWatermark("event_ts", delay).groupBy("id", win.alias("w"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
                  F.max("temperature").alias("max_temp"))
             .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "cnt", "min_temp", "max_temp"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{run.output}/windows/batch_id={batch_id}")

    _run(stats.writeStream.outputMode("update").foreachBatch(handle), run)


def latest_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each window's latest statistics from the sensor window stream."""
    changes = spark.read.option("basePath", f"{run.output}/windows").parquet(f"{run.output}/windows/batch_id=*")
    latest = changes.groupBy("id", "window_start").agg(F.max("batch_id").alias("batch_id"))
    return changes.join(latest, ["id", "window_start", "batch_id"]).drop("batch_id")


def run_latest_temperatures(spark: SparkSession, lines: DataFrame, run: StreamRun, connect: Callable[[], Store]) -> None:
    """Keep every sensor's latest temperature in a hash store while readings arrive, until the stream is drained."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_to_store(latest_values(parsing.parse_sensor_reading(batch)), connect)

    _run(lines.writeStream.foreachBatch(handle), run)


def run_sensor_sessions(spark: SparkSession, lines: DataFrame, run: StreamRun, gap: str = "15 seconds",
                        delay: str = "1 minute") -> None:
    """Activity sessions per sensor on a stream: each is written once, when no reading can extend it any more.

    Open sessions wait in Spark's state store and merge when a reading closes
    the gap between them.  Readings more than ``delay`` late are dropped.
    ``session_end`` lies ``gap`` after the last reading; one at that very
    moment starts a new session.
    """
    readings = parsing.parse_sensor_reading(lines).withColumn("event_ts", parsing.event_time(F.col("ts_s")))
    found = (readings.withWatermark("event_ts", delay).groupBy("id", F.session_window("event_ts", gap).alias("s"))
             .agg(*(c.alias(name) for name, c in reading_stats().items()))
             .select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *reading_stats()))
    _run(found.writeStream.outputMode("append").format("parquet").option("path", f"{run.output}/sessions"), run)


# ---------------------------------------------------------------- live sources

def hot_items_from_topic(spark: SparkSession, topic: str, bootstrap_servers: str, folder: str,
                         every: str | None = None) -> WindowedTopN:
    """Hot items on a live behaviour topic; offsets, state and outputs live under ``folder``.

    Keeps running with a micro-batch ``every`` so often, or ends when the topic has nothing new if no
    interval is given.  Needs the Spark Kafka connector.
    """
    prepare(spark)
    messages = kafka_lines(spark, topic, bootstrap_servers, "earliest")
    return run_hot_items_stream(spark, messages, StreamRun(folder, every), ended=False)


def hot_pages_from_files(spark: SparkSession, log_folder: str, folder: str, every: str | None = None) -> WindowedTopN:
    """Hot pages on text log files arriving in ``log_folder``, one file per micro-batch.

    ``seq`` only identifies a line within its micro-batch (it is carried to
    the late output); the watermark advances between micro-batches.  With
    ``every``, the job keeps waiting for new files.
    """
    prepare(spark)
    lines = text_file_lines(spark, log_folder, files_per_batch=1).select("line")
    return run_hot_pages_stream(spark, lines, StreamRun(folder, every), ended=False)


def hot_pages_from_log(spark: SparkSession, path: str, folder: str, every: str | None = None) -> LateRevisions:
    """Hot pages on one growing log file, with a correction for every late request.

    Each call goes on with the lines finished since the last one; with ``every``, one call follows the file.
    """
    prepare(spark)
    return run_hot_pages_revisions(spark, log_lines(spark, path), StreamRun(folder, every), ended=False)


def hot_pages_from_socket(spark: SparkSession, host: str, port: int, folder: str,
                          every: str = "5 seconds") -> WindowedTopN:
    """Hot pages on the log lines that a TCP server sends, until the query is stopped.

    A socket does not send a line twice, so lines in flight are lost if the job fails; start again with a new ``folder``.
    """
    prepare(spark)
    return run_hot_pages_stream(spark, socket_lines(spark, host, port), StreamRun(folder, every), ended=False)


def keep_log_lines(spark: SparkSession, path: str, run: StreamRun) -> None:
    """Append the lines that a growing log file has finished since the last call to a table."""
    prepare(spark)
    _run(log_lines(spark, path).writeStream.format("parquet").option("path", f"{run.output}/lines"), run)


def kept_log_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``line_no, line``: the lines kept so far, numbered from 1 in the order of the file."""
    return numbered(spark.read.parquet(f"{run.output}/lines"), [F.col("seq").asc()], pos_col="line_no").select("line_no", "line")


# ---------------------------------------------------------------- count windows

COUNT_WINDOW_OUTPUT = ("id STRING, group_no BIGINT, first_seq BIGINT, last_seq BIGINT, cnt BIGINT, "
                       "min_temp DOUBLE, max_temp DOUBLE")
COUNT_WINDOW_STATE = "pending_seq ARRAY<BIGINT>, pending_temp ARRAY<DOUBLE>, next_group BIGINT"


def _count_window_groups(size: int):
    """State function: per sensor, cut arrivals into groups of ``size``; keep the unfinished rest."""
    import math

    import pandas as pd

    def extremes(values):
        numbers = [v for v in values if not math.isnan(v)]
        lowest = min(numbers) if numbers else math.nan
        highest = math.nan if len(numbers) < len(values) else max(numbers)
        return lowest, highest

    def step(key, batches, state):
        if state.exists:
            pending_seq, pending_temp, next_group = state.get
            pending = list(zip(pending_seq, pending_temp))
        else:
            pending, next_group = [], 0
        arrived = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        pending += list(zip(arrived["seq"].tolist(), arrived["temperature"].tolist()))
        out = []
        while len(pending) >= size:
            group, pending = pending[:size], pending[size:]
            lowest, highest = extremes([t for _, t in group])
            out.append((key[0], next_group, group[0][0], group[-1][0], size, lowest, highest))
            next_group += 1
        state.update(([s for s, _ in pending], [t for _, t in pending], next_group))
        yield pd.DataFrame(out, columns=["id", "group_no", "first_seq", "last_seq", "cnt", "min_temp", "max_temp"])
    return step


def run_count_windows_stream(spark: SparkSession, lines: DataFrame, run: StreamRun, size: int = 5) -> None:
    """Groups of ``size`` consecutive readings per sensor on a stream; unfinished groups wait in state.

    Arrival order is micro-batch order, then ``seq`` within a micro-batch.
    The state of a sensor holds fewer than ``size`` readings.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    readings = parsing.parse_sensor_reading(lines).select("id", "seq", "temperature")
    groups = readings.groupBy("id").applyInPandasWithState(
        _count_window_groups(size), COUNT_WINDOW_OUTPUT, COUNT_WINDOW_STATE, "append", GroupStateTimeout.NoTimeout)
    _run(groups.writeStream.outputMode("append").format("parquet")
         .option("path", f"{run.output}/count_windows"), run)
