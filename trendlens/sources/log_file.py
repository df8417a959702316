"""A growing log file as a stream whose line numbers survive restarts.

``spark.readStream.format("log_lines")`` gives ``seq, line`` for every finished
line of one file.  ``seq`` is the byte at which the line starts, so it is unique,
ascends with the file and is the same however many runs read it.  Progress is the
byte after the last line read, kept in the query's checkpoint.

Only a line feed ends a line.  What follows the last one waits until it is
finished.  New bytes are cut into ranges that tasks read on their own; a line
belongs to the range in which it starts.  The path may be any that Arrow's file
systems open (local and shared folders, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes of a range, and bytes read at once.
RANGE_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20


def open_file(path: str) -> pa.NativeFile:
    system, own = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return system.open_input_file(own)


def after_last_line(file: pa.NativeFile, start: int) -> int:
    """The byte after the last line feed at or behind ``start``; ``start`` if there is none."""
    end = file.size()
    while end > start:
        begin = max(start, end - CHUNK_BYTES)
        found = file.read_at(end - begin, begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        end = begin
    return start


@dataclass
class ByteRange(InputPartition):
    """Bytes ``start`` to ``end`` of a file; ``first`` says that a line starts at ``start``."""

    start: int
    end: int
    first: bool


class LogLinesReader(DataSourceStreamReader):
    """Lines between two byte positions."""

    def __init__(self, path: str, range_bytes: int):
        self.path, self.range_bytes = path, range_bytes
        self.at = 0

    def initialOffset(self) -> dict:
        return {"at": 0}

    def latestOffset(self) -> dict:
        with open_file(self.path) as file:
            self.at = after_last_line(file, self.at)
        return {"at": self.at}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        self.at = max(self.at, end["at"])
        cuts = range(start["at"], end["at"], self.range_bytes)
        return [ByteRange(a, min(a + self.range_bytes, end["at"]), a == start["at"]) for a in cuts]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        with open_file(self.path) as file:
            at, rest = partition.start, b""
            if not partition.first:
                # The line that ends behind this byte started in an earlier range.
                at -= 1
            skipping = not partition.first
            position = at
            while at < partition.end:
                data = file.read_at(CHUNK_BYTES, position)
                if not data:
                    break
                position += len(data)
                lines = (rest + data).split(b"\n")
                rest = lines.pop()
                starts, texts = [], []
                for line in lines:
                    if skipping:
                        skipping = False
                    elif at < partition.end:
                        starts.append(at)
                        texts.append(line)
                    at += len(line) + 1
                if starts:
                    text = pa.array(texts, pa.binary()).cast(pa.string(), safe=False)
                    yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), text], names=["seq", "line"])


class LogLines(DataSource):
    """The stream format ``log_lines``; options ``path`` and ``rangeBytes``."""

    @classmethod
    def name(cls) -> str:
        return "log_lines"

    def schema(self) -> str:
        return "seq long, line string"

    def streamReader(self, schema) -> LogLinesReader:
        return LogLinesReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


def log_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The finished lines of a growing file as a stream of ``seq, line``."""
    spark.dataSource.register(LogLines)
    return spark.readStream.format("log_lines").option("rangeBytes", range_bytes).load(path)
