"""Sensor readings: parsing, selection, windowed statistics and sinks.

Temperatures keep NaN; Spark orders NaN above every number, so ``min`` and
``max`` treat it as the largest value.  Window statistics are built-in
mergeable aggregates, partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import parsing
from trendlens.functions.text import number_text
from trendlens.operators.ordering import positions
from trendlens.operators.sessions import sessions
from trendlens.operators.windows import sliding_window_aggregate
from trendlens.session import prepare
from trendlens.sources.stores import Store, write_to_store
from trendlens.sources.tables import read_table

#: Sensor chosen by the selection jobs.
SELECTED_SENSOR = "probe-core-1"
#: Name of the key-value hash holding the latest temperature per sensor.
HASH_NAME = "sens_temps"
#: Search index and document type of the reading documents.
INDEX_NAME = "sensor"
DOC_TYPE = "redaingdata"
#: Readings per count window.
COUNT_WINDOW = 5

READINGS_VIEW = "sensor_readings"

SELECT_SENSOR_SQL_TEXT = f"SELECT id, temperature FROM {READINGS_VIEW} WHERE id = :sensor"

STAT_NAMES = ("cnt", "min_temp", "max_temp")


def reading_stats() -> dict:
    """Count, minimum and maximum temperature (NaN above every number)."""
    return {"cnt": F.count(F.lit(1)), "min_temp": F.min("temperature"), "max_temp": F.max("temperature")}


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "sensor_log")


def parse_sensor_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid line, resent lines included."""
    return parsing.parse_sensor_reading(_raw(spark, data_dir))


def sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines that fail parsing, with the line unchanged and a reason."""
    return parsing.sensor_rejects(_raw(spark, data_dir))


def register_readings(spark: SparkSession, data_dir: str, view: str = READINGS_VIEW) -> DataFrame:
    readings = parse_sensor_reading(spark, data_dir)
    readings.createOrReplaceTempView(view)
    return readings


def sensor_select_sql(spark: SparkSession, data_dir: str, sensor: str = SELECTED_SENSOR) -> DataFrame:
    """Id and temperature of every reading of one sensor, chosen in SQL with a bound parameter."""
    register_readings(spark, data_dir)
    return spark.sql(SELECT_SENSOR_SQL_TEXT, args={"sensor": sensor})


def sensor_select_dsl(spark: SparkSession, data_dir: str, sensor: str = SELECTED_SENSOR) -> DataFrame:
    """The same selection written with column expressions."""
    readings = parse_sensor_reading(spark, data_dir)
    return readings.where(F.col("id") == F.lit(sensor)).select("id", "temperature")


def _event_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_ts", parsing.event_time(F.col("ts_s")))


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max temperature per sensor in 15-second event-time windows."""
    rows = _event_time(parse_sensor_reading(spark, data_dir))
    return sliding_window_aggregate(rows, ["id"], "event_ts", "15 seconds", None, reading_stats())


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics in 15-second windows sliding every 10 seconds."""
    rows = _event_time(parse_sensor_reading(spark, data_dir))
    return sliding_window_aggregate(rows, ["id"], "event_ts", "15 seconds", "10 seconds", reading_stats())


def window_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics in 15-second windows of arrival time (``recv_ts``)."""
    rows = parse_sensor_reading(spark, data_dir)
    return sliding_window_aggregate(rows, ["id"], "recv_ts", "15 seconds", None, reading_stats())


def window_session(spark: SparkSession, data_dir: str, gap_s: int = 15) -> DataFrame:
    """Sessions per sensor: readings at most ``gap_s`` seconds apart belong together.

    The session ends ``gap_s`` after its last reading.  Built as gaps and
    islands over time blocks (:func:`trendlens.operators.sessions.sessions`)
    so that a busy sensor is split over many tasks.
    """
    rows = parse_sensor_reading(spark, data_dir)
    found = sessions(rows, "id", "ts_s", gap_s, reading_stats(), tie_breaker="seq")
    return found.select(
        "id", parsing.event_time(F.col("session_start_t")).alias("session_start"),
        parsing.event_time(F.try_add("session_last_t", F.lit(gap_s))).alias("session_end"), *STAT_NAMES)


def window_count(spark: SparkSession, data_dir: str, size: int = COUNT_WINDOW) -> DataFrame:
    """Groups of ``size`` consecutive readings per sensor in arrival order; only full groups."""
    rows = parse_sensor_reading(spark, data_dir)
    numbered = positions(rows, [F.col("seq").asc()], F.col("seq"), partition_cols=("id",))
    grouped = numbered.withColumn("group_no", F.expr(f"(pos - 1) div {size}"))
    groups = grouped.groupBy("id", "group_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        *[c.alias(name) for name, c in reading_stats().items()])
    return groups.where(F.col("cnt") == size).select(
        "id", "group_no", "first_seq", "last_seq", "cnt", "min_temp", "max_temp")


# ---------------------------------------------------------------- sinks

def latest_temperatures(readings: DataFrame) -> DataFrame:
    """``field, value``: the temperature text of each sensor's last arrival (largest ``seq``)."""
    latest = readings.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature"))
    return latest.select(F.col("id").alias("field"), number_text(F.col("temperature")).alias("value"))


def sink_hash_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content of hash ``sens_temps`` after the job: latest temperature per sensor.

    :func:`trendlens.sources.sinks.write_hash` upserts these fields into the
    external store.
    """
    fields = latest_temperatures(parse_sensor_reading(spark, data_dir))
    return fields.select(F.lit(HASH_NAME).alias("hash"), "field", "value")


def reading_documents(readings: DataFrame) -> DataFrame:
    """One search document per reading, with an id that is stable across runs."""
    return readings.select(
        "seq",
        F.concat(F.lit("reading-"), F.col("seq").cast("string")).alias("doc_id"),
        F.lit(INDEX_NAME).alias("index_name"),
        F.col("id"),
        F.col("ts_s").cast("string").alias("timestamps"),
        number_text(F.col("temperature")).alias("temps"),
    )


def sink_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents indexed for every reading (see :func:`trendlens.sources.sinks.write_search_index`)."""
    return reading_documents(parse_sensor_reading(spark, data_dir))


def latest_values(readings: DataFrame) -> DataFrame:
    """``key, seq, value``: each sensor's last temperature as text, and its arrival number."""
    latest = readings.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature"), F.max("seq").alias("seq"))
    return latest.select(F.col("id").alias("key"), "seq", number_text(F.col("temperature")).alias("value"))


def document_values(readings: DataFrame) -> DataFrame:
    """``key, seq, value``: every reading's search document as JSON, under its stable id."""
    body = F.to_json(F.struct("id", "timestamps", "temps"))
    return reading_documents(readings).select(F.col("doc_id").alias("key"), "seq", body.alias("value"))


def publish(spark: SparkSession, data_dir: str, latest: Callable[[], Store], documents: Callable[[], Store]) -> None:
    """Send the latest temperatures to a hash store and all readings to a search index; can be repeated."""
    readings = parse_sensor_reading(spark, data_dir)
    write_to_store(latest_values(readings), latest)
    write_to_store(document_values(readings), documents)


def run(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write parsed readings, rejected lines and the window statistics under ``out_dir``.

    The readings are written once and every statistic reads them back, so
    the raw lines are parsed a single time.
    """
    raw = _raw(spark, data_dir)
    classified = parsing.classify_sensor(raw)
    classified.where(F.col("reason").isNotNull()).select("seq", "line", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejects")
    parsing.parsed_sensor(classified).write.mode("overwrite").parquet(f"{out_dir}/readings")
    readings = _event_time(spark.read.parquet(f"{out_dir}/readings"))
    sliding_window_aggregate(readings, ["id"], "event_ts", "15 seconds", None, reading_stats()) \
        .write.mode("overwrite").parquet(f"{out_dir}/tumbling")
    sliding_window_aggregate(readings, ["id"], "event_ts", "15 seconds", "10 seconds", reading_stats()) \
        .write.mode("overwrite").parquet(f"{out_dir}/sliding")
    latest_temperatures(readings).write.mode("overwrite").parquet(f"{out_dir}/latest")
