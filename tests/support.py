"""Helpers shared by the tests: data folders and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["behavior_log", "access_log", "sensor_log", "order_log", "text_lines", "side_lines", "events",
          "documents", "region", "orders"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``; TEST_DATA_DIR names the parent."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    cols = []
    for name, type_name, *_ in described:
        quoted = '"' + name.replace('"', '""') + '"'
        cols.append(f"epoch_us({quoted}) AS {quoted}" if type_name.startswith("TIMESTAMP") else quoted)
    wrapped = f"SELECT {', '.join(cols)} FROM ({sql})"
    return [tuple(_norm(v) for v in r) for r in con.execute(wrapped).fetchall()]


def spark_rows(df) -> list[tuple]:
    """Collected rows with timestamps as epoch microseconds (far-future times fit)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
            if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multiset equality with a short report of the first differences."""
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected; "
                         f"missing {missing}; unexpected {extra}")


def one_file_per_batch(df, folder: str, column: str, batches: int, first: int = 0, last: int | None = None) -> None:
    """Write ranges of a small table as single files, so one uninterrupted stream reads a file per micro-batch."""
    from trendlens.sources.replay import equal_ranges

    for low, high in equal_ranges(df, column, batches)[first:last]:
        df.where((df[column] >= low) & (df[column] < high)).coalesce(1).write.mode("append").parquet(folder)
