"""Writing to key-value stores and search indexes so that an old value never replaces a newer one.

Every value carries the arrival number of the event that it comes from, and the
store keeps a value only if its number is not below the one it holds.  Tasks can
then be repeated, run twice at once or finish late, and a job can be started
again after a failure: the content ends up the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

BATCH_SIZE = 1000


class Store(Protocol):
    """A connection that a task or the end of a job opens for itself."""

    def upsert(self, items: list[tuple[str, int, str]]) -> None:
        """Keep each (key, seq, value) unless the key already holds a larger seq."""

    def finished(self, rows: int, complete: bool) -> None:
        """A job ended after sending ``rows``; it is repeated if not ``complete``."""


@dataclass
class Sent(WriterCommitMessage):
    """How many rows a task has sent."""

    rows: int


class StoreWriter(DataSourceWriter):
    """Sends the rows of each task in batches, and tells the store when the job has ended."""

    def __init__(self, connect: Callable[[], Store]):
        self.connect = connect

    def write(self, iterator: Iterator[Row]) -> Sent:
        store, rows = self.connect(), 0
        for items in batched(iterator, BATCH_SIZE):
            store.upsert([(r["key"], r["seq"], r["value"]) for r in items])
            rows += len(items)
        return Sent(rows)

    def commit(self, messages: list[Sent | None]) -> None:
        self.connect().finished(sum(m.rows for m in messages if m), True)

    def abort(self, messages: list[Sent | None]) -> None:
        self.connect().finished(sum(m.rows for m in messages if m), False)


def write_to_store(values: DataFrame, connect: Callable[[], Store]) -> None:
    """Upsert ``key, seq, value`` rows through connections that ``connect`` opens where they are needed."""

    class StoreSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "guarded_store"

        def writer(self, schema, overwrite: bool) -> StoreWriter:
            return StoreWriter(connect)

    values.sparkSession.dataSource.register(StoreSource)
    values.select("key", "seq", "value").write.format("guarded_store").mode("append").save()


def redis_store(host: str, hash_name: str, port: int = 6379, password: str | None = None) -> Callable[[], Store]:
    """Connections to one hash of a Redis server; needs the ``redis`` package on executors.

    The arrival numbers lie in a second hash, and a script on the server
    compares and sets both in one step.
    """
    script = ("for i = 1, #ARGV, 3 do local old = redis.call('HGET', KEYS[2], ARGV[i]) "
              "if not old or tonumber(old) <= tonumber(ARGV[i + 1]) then "
              "redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 1]) redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 2]) end end")

    class RedisHash:
        def __init__(self):
            import redis
            self.client = redis.Redis(host=host, port=port, password=password)

        def upsert(self, items: list[tuple[str, int, str]]) -> None:
            self.client.eval(script, 2, hash_name, f"{hash_name}:seq", *(x for item in items for x in item))

        def finished(self, rows: int, complete: bool) -> None:
            self.client.close()

    return RedisHash
