"""One commit record per micro-batch, which makes all of its outputs visible together.

Every output of a batch goes to ``<folder>/<output>/batch_id=<batch>``.  The batch's
record is written last, in one step, and readers look at recorded batches only.  A
job that stops between two writes thus leaves nothing visible, and the batch that
Spark then repeats overwrites the rest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendlens.streaming.storage import child_names, write_small_text


@dataclass(frozen=True)
class BatchLedger:
    """Records under ``<folder>/ledger`` with the number of rows, or another figure, for each name in ``figures``."""

    folder: str
    figures: tuple[str, ...]

    def commit(self, spark: SparkSession, batch_id: int, figures: dict[str, int]) -> None:
        write_small_text(spark, f"{self.folder}/ledger/{batch_id}.json", json.dumps({"batch_id": batch_id, **figures}))

    def records(self, spark: SparkSession) -> DataFrame:
        """``batch_id`` and the figures of every recorded batch."""
        schema = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", *self.figures)])
        if not self._committed(spark):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(f"{self.folder}/ledger/*.json")

    def output(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The rows of one output in all recorded batches, with ``batch_id``; none before the first record."""
        paths = [f"{self.folder}/{name}/batch_id={b}" for b in self._committed(spark)]
        return spark.read.option("basePath", f"{self.folder}/{name}").parquet(*paths) if paths else None

    def _committed(self, spark: SparkSession) -> list[int]:
        names = child_names(spark, f"{self.folder}/ledger")
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())
