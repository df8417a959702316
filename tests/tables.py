"""Build small raw tables for tests, with the library's declared schemas."""

from __future__ import annotations

import os

from trendlens.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each named table's rows as ``<folder>/<name>.parquet`` and return ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def behavior_rows(lines: list[str | None], first_id: int = 1) -> list[tuple]:
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(first_id + i, i % 3, base, line) for i, line in enumerate(lines)]


def numbered(lines: list[str | None], first_id: int = 1) -> list[tuple]:
    return [(first_id + i, line) for i, line in enumerate(lines)]
