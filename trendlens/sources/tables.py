"""Declared schemas and readers for the raw input tables.

The jobs receive raw message values and text lines, never parsed rows, so
each table is read with the schema written here; nothing is inferred from
data.  Column pruning and filters reach the Parquet scan because the readers
are plain ``spark.read`` calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_LOG = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SIDE_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "access_log": ACCESS_LOG,
    "sensor_log": SENSOR_LOG,
    "order_log": ORDER_LOG,
    "text_lines": TEXT_LINES,
    "side_lines": SIDE_LINES,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file (``value STRING``)."""
    return spark.read.text(path)


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Replay a folder of Parquet files of one raw table as a stream.

    Each file becomes a micro-batch when ``files_per_batch`` is 1, so the
    producer that writes the files decides the batch boundaries.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def values_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows with a declared schema (for parameters and examples)."""
    return spark.createDataFrame(rows, schema)


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer tasks than the cluster has.

    A table stored in a few large row groups scans in a few tasks, and every
    per-row step after the scan (parsing, tokenising, window fan-out) would
    run in those tasks only.  A round-robin repartition then costs one
    shuffle of the raw rows and buys full parallelism.  A table split into
    at least as many tasks as there are cores - the normal case on a
    cluster - is returned unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(cores) if tasks < cores else df
