"""The behaviour topic as a history table that holds every event once.

A topic may deliver an event several times.  :func:`load_history` appends what
is new since the last load, grouped by event; :func:`read_history` merges the
loads.  Each load notes the last message of every topic partition when all of
its rows are written: loading the same messages again adds nothing, and a load
that failed half-way is written anew.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import parsing
from trendlens.session import new_work_dir, prepare
from trendlens.sources.tables import read_table, spread_over_cores
from trendlens.streaming.storage import child_names, read_small_text, write_small_text

EVENT = ("user_id", "item_id", "category_id", "behavior", "ts_s")


def _loads(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completed loads."""
    names = child_names(spark, f"{folder}/marks")
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def load_history(raw: DataFrame, folder: str) -> None:
    """Add the messages of ``raw`` that no earlier load has seen; lines that fail parsing go to ``rejects``.

    Messages of a topic partition arrive by ascending ``msg_id``.
    """
    spark = raw.sparkSession
    done = _loads(spark, folder)
    marks = json.loads(read_small_text(spark, f"{folder}/marks/{done[-1]}.json")) if done else {}
    load = done[-1] + 1 if done else 0
    if marks:
        seen = F.create_map(*(F.lit(v) for part, last in marks.items() for v in (int(part), last)))
        raw = raw.where(F.col("msg_id") > F.coalesce(F.try_element_at(seen, F.col("topic_part")), F.lit(-2 ** 63)))
    latest = {str(r["topic_part"]): r["last"]
              for r in raw.groupBy("topic_part").agg(F.max("msg_id").alias("last")).collect()}
    if not latest:
        return
    classified = parsing.classify_behavior(spread_over_cores(raw))
    events = classified.where(F.col("reason").isNull()).groupBy(*EVENT).agg(
        F.min("msg_id").alias("first_msg_id"), F.count("*").alias("deliveries"))
    events.write.mode("overwrite").parquet(f"{folder}/events/load={load}")
    classified.where(F.col("reason").isNotNull()).select("msg_id", "line", "reason") \
        .write.mode("overwrite").parquet(f"{folder}/rejects/load={load}")
    write_small_text(spark, f"{folder}/marks/{load}.json", json.dumps(marks | latest))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every event once, with its first message and the number of its deliveries over all loads."""
    schema = ("user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts_s BIGINT, "
              "first_msg_id BIGINT, deliveries BIGINT")
    paths = [f"{folder}/events/load={n}" for n in _loads(spark, folder)]
    loaded = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return loaded.groupBy(*EVENT).agg(F.min("first_msg_id").alias("first_msg_id"), F.sum("deliveries").alias("deliveries")) \
        .select("first_msg_id", *EVENT, "deliveries")


def behavior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after one load of the whole behaviour log."""
    prepare(spark)
    folder = new_work_dir(spark, "behavior-history")
    load_history(read_table(spark, data_dir, "behavior_log"), folder)
    return read_history(spark, folder)
