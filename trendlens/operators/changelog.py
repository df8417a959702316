"""A ranking emitted as a changelog of additions and retractions.

The ranking of a window grows as rows arrive.  Arrival order is cut into
blocks (the same blocks the watermark uses), and the changelog holds, per
window, the difference between its top N after one block and after the
next: a row that leaves the top N (or changes count or rank) is retracted,
the new row is added.  Folding all changes in order leaves the final top N.

Only a bounded set of candidates reaches the per-window step.  Counts only
grow, so a key in the top N after block ``b`` is among the top N of the keys
updated in the block of its last update (any N keys that beat it then still
beat it later).  The candidates are therefore the top N per (window, block)
by running count - at most N times the block count per window, whatever
the key count - and the sequential fold over blocks runs on those alone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.ranking import rank_in_window


def _changes_of_window(top: int, key: str):
    def changes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_block", key])
        latest: dict = {}
        shown: set = set()
        out = []
        seq = 0
        for _, block_rows in pdf.groupby("_block", sort=True):
            for k, c in zip(block_rows[key], block_rows["cnt"]):
                latest[k] = c
            ranked = sorted(latest.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
            now = {(k, c, i + 1) for i, (k, c) in enumerate(ranked)}
            for k, c, r in sorted(shown - now, key=lambda x: x[2]):
                out.append((False, k, c, r, seq))
                seq += 1
            for k, c, r in sorted(now - shown, key=lambda x: x[2]):
                out.append((True, k, c, r, seq))
                seq += 1
            shown = now
        end = pdf["window_end_ms"].iloc[0]
        return pd.DataFrame({
            "window_end_ms": [end] * len(out),
            "is_add": [o[0] for o in out],
            key: [o[1] for o in out],
            "cnt": [o[2] for o in out],
            "row_num": [o[3] for o in out],
            "change_no": [o[4] for o in out],
        })
    return changes


def ranking_changelog(block_counts: DataFrame, key: str, key_type: T.DataType, top: int) -> DataFrame:
    """``window_end_ms, is_add, key, cnt, row_num, change_no`` from per-block counts.

    ``block_counts`` holds ``window_end_ms, key, _block, n``: rows counted
    in each window per arrival block.
    """
    running = Window.partitionBy("window_end_ms", key).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = block_counts.withColumn("cnt", F.sum("n").over(running).cast("long"))
    candidates = rank_in_window(cumulative, ["window_end_ms", "_block"],
                                [F.col("cnt").desc(), F.col(key).asc()], top, "_r")
    schema = T.StructType([
        T.StructField("window_end_ms", T.LongType()), T.StructField("is_add", T.BooleanType()),
        T.StructField(key, key_type), T.StructField("cnt", T.LongType()),
        T.StructField("row_num", T.LongType()), T.StructField("change_no", T.LongType())])
    return (candidates.select("window_end_ms", "_block", key, "cnt")
            .groupBy("window_end_ms").applyInPandas(_changes_of_window(top, key), schema))
