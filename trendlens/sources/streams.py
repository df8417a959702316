"""Streaming sources: topics, sockets and replayed files.

All return streaming DataFrames of raw text with the same columns the batch
tables have, so the parsers and operators apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.parsing import event_time


def kafka_lines(spark: SparkSession, topic: str, bootstrap_servers: str, starting_offsets: str = "latest",
                **options: str) -> DataFrame:
    """Message values of a Kafka topic as ``msg_id, topic_part, ingest_ts, line``.

    Offsets are kept in the query's checkpoint, so a restarted query resumes
    where it stopped.  ``msg_id`` orders messages within a partition
    (partition in the high bits, offset in the low bits).  Needs the Spark
    Kafka connector.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return records_to_lines(reader.load())


def records_to_lines(records: DataFrame) -> DataFrame:
    """Kafka source rows (``key, value, topic, partition, offset, timestamp``) as raw behaviour lines."""
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_part"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("line"),
    )


def kafka_csv_table(spark: SparkSession, topic: str, bootstrap_servers: str, view: str, **options: str) -> DataFrame:
    """A topic of CSV behaviour messages as a named streaming view with message metadata."""
    return register_csv_table(kafka_lines(spark, topic, bootstrap_servers, **options), view)


def register_csv_table(lines: DataFrame, view: str) -> DataFrame:
    """Valid behaviour messages with their metadata, registered as ``view`` (batch or stream)."""
    from trendlens.functions import parsing

    table = parsing.classify_behavior(lines).where(F.col("reason").isNull()).select(
        "msg_id", "topic_part", "ingest_ts", "user_id", "item_id", "category_id", "behavior",
        event_time(F.col("ts_s")).alias("ts"))
    table.createOrReplaceTempView(view)
    return table


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``line``.  A socket cannot be replayed after a failure."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))


def text_file_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder`` as ``line``."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(F.col("value").alias("line"))
