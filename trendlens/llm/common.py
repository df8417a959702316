"""Helpers shared by the text-corpus operators: table reading, Arrow steps, word splitting."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_work_dir, prepare
from trendlens.sources.tables import table_path

#: Rows handed to a Python step at once.  Texts may be long, so batches stay small.
ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table; other columns are never read."""
    prepare(spark)
    for key, value in ARROW_CONF.items():
        spark.conf.set(key, value)
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


#: Bytes of a table that a step looks at together; its arrays take many times that.
STEP_BYTES = 2 << 20


def pieces(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of a table in parts of up to ``STEP_BYTES``, one row at least."""
    if table.nbytes <= STEP_BYTES or table.num_rows < 2:
        yield table
    else:
        half = table.num_rows // 2
        yield from pieces(table.slice(0, half))
        yield from pieces(table.slice(half))


def free_memory() -> None:
    """Give memory that a finished step no longer uses back to the system.

    Python workers outlive their tasks, and what each of them keeps for itself
    adds up in an executor.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``step`` to the rows of ``df``, a few megabytes at a time; it returns a table of ``schema``."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for piece in pieces(pa.Table.from_batches([batch])):
                    yield from step(piece).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from steps(batches)
        free_memory()

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the n + 1 offsets of its rows (null is empty)."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


#: Bytes that separate words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


#: The same and all other ASCII characters but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray,
             between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and for each row its first word (n + 1 values).

    Words are runs of bytes outside ``between``; a row's end always ends a word.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    opens[cuts] = True
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


#: An odd multiplier and its inverse modulo 2**64, for polynomial hashes over prefix sums.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


#: Bytes whose words are hashed at a time, so that the sums stay in the processor's cache.
HASHED_BYTES = 1 << 17


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, and the Latin-1 capitals in UTF-8."""
    up = (data >= 65) & (data <= 90)
    up[1:] |= (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    return data + up.astype(np.uint8) * 32


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of mixed values do not cancel."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, independent of where the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    back = powers(BASE_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word's bytes; ``starts`` and ``ends`` ascend."""
    out = np.empty(len(starts), np.uint64)
    mixed = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) + np.uint64(1)
    ahead, back = powers(BASE, HASHED_BYTES), powers(BASE_INVERSE, HASHED_BYTES)
    sums = np.zeros(HASHED_BYTES + 1, np.uint64)
    a = 0
    while a < len(starts):
        b = int(np.searchsorted(ends, starts[a] + HASHED_BYTES, "right"))
        if b == a:  # one word longer than a chunk
            b = a + 1
            out[a:b] = span_hashes(mixed[data[starts[a]:ends[a]]] - np.uint64(1), np.array([0]), ends[a:b] - starts[a])
        else:
            size = ends[b - 1] - starts[a]
            np.cumsum(mixed[data[starts[a]:ends[b - 1]]] * ahead[:size], out=sums[1:size + 1])
            begin, end = starts[a:b] - starts[a], ends[a:b] - starts[a]
            out[a:b] = mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))
        a = b
    return out


def sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """The rows with the ``size`` smallest hashes of ``key``, the same for any order of the rows.

    The hashes are ranked alone, so no task sends whole rows to be sorted.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    last = hashed.select("_hash").orderBy("_hash").limit(size).agg(F.max("_hash")).first()[0]
    return hashed.filter(F.col("_hash") <= F.lit(last)).orderBy("_hash").drop("_hash").limit(size)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and joins
    with the table get a shuffle on both sides, which adaptive execution can
    split where a key is hot.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
