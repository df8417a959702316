"""Sinks: text lines, topics, a key-value hash store and a search index.

Every writer runs inside the executors (``foreachPartition``) or through a
Spark data source; nothing is funnelled through the driver.  External
clients are created per partition by a caller-supplied factory, so a job
runs against the real service in production and against an in-process fake
in tests.  Writes are idempotent where the service allows it: hash fields
are upserts and search documents carry a deterministic id, so a retried task
leaves the same final state.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_SIZE = 1000


# ---------------------------------------------------------------- text lines and console

def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (a distributed text sink)."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def print_lines(lines: DataFrame, column: str = "line", max_rows: int = 20, label: str | None = None) -> None:
    """Print up to ``max_rows`` lines to standard output, optionally prefixed ``label> ``.

    Bounded on purpose: the console is for inspection, the text sink for results.
    """
    shown = lines.select(column).limit(max_rows).collect()
    for row in shown:
        print(f"{label}> {row[0]}" if label else row[0])


# ---------------------------------------------------------------- topics

def topic_messages(lines: DataFrame, value_col: str = "line") -> DataFrame:
    """Messages for a topic: null key, the value unchanged (null stays null)."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(value_col).alias("value"))


def publish_to_kafka(messages: DataFrame, topic: str, bootstrap_servers: str, **options: str) -> None:
    """Publish ``key, value`` rows to a Kafka topic with one writer per partition.

    Needs the Spark Kafka connector on the classpath.  Parallel writers do not
    keep any order across partitions.
    """
    writer = (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Publish ``key, value`` rows to a folder that stands in for a topic.

    Each partition writes its own file, as parallel topic writers would.
    """
    messages.write.mode("overwrite").parquet(folder)


# ---------------------------------------------------------------- key-value hash store

def write_hash(fields: DataFrame, hash_name: str, client_factory: Callable[[], Any],
               field_col: str = "field", value_col: str = "value", batch_size: int = BATCH_SIZE) -> None:
    """``HSET hash_name field value`` for every row, pipelined per partition.

    ``client_factory`` returns a client with ``pipeline()``; the pipeline
    needs ``hset(name, key, value)`` and ``execute()`` (the interface of the
    common Redis clients).  HSET is an upsert, so a retried partition leaves
    the same hash.
    """
    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(hash_name, row[field_col], row[value_col])
            pending += 1
            if pending >= batch_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    fields.select(field_col, value_col).foreachPartition(write_partition)


def redis_client_factory(host: str, port: int = 6379, password: str | None = None) -> Callable[[], Any]:
    """A factory for Redis clients, for :func:`write_hash`; needs the ``redis`` package on executors."""
    def make():
        import redis
        return redis.Redis(host=host, port=port, password=password)
    return make


# ---------------------------------------------------------------- search index

def bulk_body(docs: Iterable[dict], index: str, doc_type: str | None) -> str:
    """An NDJSON bulk request that indexes each document under its ``doc_id``."""
    lines = []
    for doc in docs:
        meta = {"_index": index, "_id": doc["doc_id"]}
        if doc_type:
            meta["_type"] = doc_type
        lines.append(json.dumps({"index": meta}, ensure_ascii=False))
        lines.append(json.dumps(doc["source"], ensure_ascii=False))
    return "\n".join(lines) + "\n"


def write_search_index(docs: DataFrame, index: str, doc_type: str | None, sender_factory: Callable[[], Any],
                       id_col: str = "doc_id", source_cols: tuple[str, ...] = (),
                       batch_size: int = BATCH_SIZE) -> None:
    """Index every row as one document, in bulk requests per partition.

    ``sender_factory`` returns a callable taking one NDJSON bulk body.  Each
    document is indexed under ``id_col``, so a retried partition overwrites
    the same documents instead of duplicating them.
    """
    cols = list(source_cols)

    def write_partition(rows: Iterable) -> None:
        send = sender_factory()
        batch: list[dict] = []
        for row in rows:
            batch.append({"doc_id": row[id_col], "source": {c: row[c] for c in cols}})
            if len(batch) >= batch_size:
                send(bulk_body(batch, index, doc_type))
                batch = []
        if batch:
            send(bulk_body(batch, index, doc_type))

    docs.select(id_col, *cols).foreachPartition(write_partition)


def http_bulk_sender_factory(base_url: str, timeout_s: float = 30.0) -> Callable[[], Callable[[str], None]]:
    """A factory of senders that POST bulk bodies to ``<base_url>/_bulk``."""
    def make():
        import urllib.request

        def send(body: str) -> None:
            request = urllib.request.Request(
                base_url.rstrip("/") + "/_bulk", data=body.encode("utf-8"), method="POST",
                headers={"Content-Type": "application/x-ndjson"})
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                reply = json.loads(response.read())
            if reply.get("errors"):
                raise RuntimeError("bulk request had failed items")
        return send
    return make


def console_stream(stream: DataFrame, output_mode: str = "append", checkpoint: str | None = None,
                   max_rows: int = 20):
    """Print every micro-batch of a stream to standard output; returns the running query."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", max_rows).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
