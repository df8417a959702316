"""Exact top-k search by inner product over a vector-approximation file.

The file holds one byte for each component of a vector, its cell, in blocks.
Blocks of queries scan the cells alone: a cell's middle and half its width bound
every inner product from above and below, and rows that cannot be among the k
best of their block are dropped.  Exact vectors are then joined in the order of
the upper bounds: first the k most promising rows of each query, whose worst
score is a floor, then every row whose bound reaches that floor.  No row left
out can change the result.  Of many equal vectors the file holds only the k + 1
with the smallest ids, as ties go to those.

The scan takes the number of queries times the number of vectors, spread over a
square grid, so that each side is sent only to the root of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.common import free_memory, map_batches, read_columns, stored

#: Components become floor(SCALE * x).
SCALE = 1024
#: Queries that scan a block of cells together.
SCANNED_AT_ONCE = 256

CELLS = "width long, rows binary, cells binary, shifts binary"
QUERIES = "width long, asking binary, exact binary"
BOUNDS = "query long, row long, upper double"
SCORES = "query long, query_id long, row long, id long, score long"


def by_width(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a table (row, x) for each length of x: the length, row keys and a matrix of components."""
    lists = table["x"].combine_chunks()
    lengths = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    flat, first = np.asarray(lists.flatten()), np.cumsum(lengths) - lengths
    for width in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == width)
        yield width, np.asarray(table["row"])[own], flat[first[own][:, None] + np.arange(width)]


def cells(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each component, and for each vector the number of low bits that its cells leave out."""
    largest = np.maximum(exact, ~exact).max(axis=1, initial=0)
    shifts = np.maximum(np.frexp(largest.astype(np.float64))[1] - 7, 0).astype(np.int8)
    return (exact >> shifts[:, None]).astype(np.int8), shifts


def cell_block(table: pa.Table) -> pa.Table:
    found = [(width, rows.tobytes(), *(a.tobytes() for a in cells(exact))) for width, rows, exact in by_width(table)]
    return pa.table([pa.array(c) for c in zip(*found)], names=["width", "rows", "cells", "shifts"])


def query_block(table: pa.Table) -> pa.Table:
    found = [(width, rows.tobytes(), exact.tobytes()) for width, rows, exact in by_width(table)]
    return pa.table([pa.array(c) for c in zip(*found)], names=["width", "asking", "exact"])


def bounds(queries: np.ndarray, cell: np.ndarray, shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every inner product of a query with a vector known by its cells."""
    step = np.ldexp(1.0, shifts.astype(np.int64))
    half = (step - 1) / 2
    middle = cell * step[:, None] + half[:, None]
    near = queries.astype(np.float64) @ middle.T
    # The last term is far above the rounding of the product.
    reach = np.abs(queries.astype(np.float64)).sum(axis=1)[:, None] * (half + step * 2.0 ** -33)
    return near - reach, near + reach


def scan(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows that may be among the ``k`` best of their block for a query, from pairs of blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            pair = batch.slice(i, 1).to_pylist()[0]
            rows, asking = (np.frombuffer(pair[c], np.int64) for c in ("rows", "asking"))
            cell = np.frombuffer(pair["cells"], np.int8).reshape(len(rows), -1)
            shifts = np.frombuffer(pair["shifts"], np.int8)
            exact = np.frombuffer(pair["exact"], np.int64).reshape(len(asking), -1)
            for at in range(0, len(asking), SCANNED_AT_ONCE):
                some = asking[at:at + SCANNED_AT_ONCE]
                lower, upper = bounds(exact[at:at + SCANNED_AT_ONCE], cell, shifts)
                own = some[:, None] == rows
                lower[own] = -np.inf
                place = max(len(rows) - k, 0)
                sure = np.partition(lower, place, axis=1)[:, place]
                q, r = np.nonzero((upper >= sure[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays([pa.array(some[q]), pa.array(rows[r]), pa.array(upper[q, r])],
                                                 names=["query", "row", "upper"])
    free_memory()


def inner_products(table: pa.Table) -> pa.Table:
    """The exact score of each pair of vectors ``q`` and ``x`` of one length."""
    q, x = (table[c].combine_chunks() for c in ("q", "x"))
    sums = np.concatenate([[0], np.cumsum(np.asarray(q.flatten()) * np.asarray(x.flatten()))]).astype(np.int64)
    ends = np.cumsum(np.asarray(pc.list_value_length(q)).astype(np.int64))
    score = sums[ends] - sums[np.concatenate([[0], ends[:-1]])]
    return table.select(["query", "query_id", "row", "id"]).append_column("score", pa.array(score))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vectors`` has id and vector; rows for which ``is_query`` holds are the
    queries.  Every row counts for itself, also where ids repeat: a query is
    compared with all rows but its own.  Rows with a null id, a null vector or
    a null or non-finite component take no part, and vectors of different
    lengths are never compared.  Returns query_id, rank, id and score, ties to
    the smaller id; an id that is a query twice has two rankings.
    """
    whole = F.col("vector").isNotNull() & F.col("id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    exact = stored(vectors.filter(whole).select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), is_query.alias("asks"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("x")), "exact-vectors")
    # Of equal vectors only the first by id can be among the k best, and a query itself may be one of them.
    copies = Window.partitionBy("x").orderBy("id", "row")
    able = exact.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    file = stored(map_batches(able.select("row", "x"), cell_block, CELLS), "vector-cells")
    asked = exact.filter("asks")

    side = math.isqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1) + 1
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    pairs = file.withColumn("down", F.pmod(F.xxhash64("rows"), F.lit(side)).cast("int")).withColumn("across", everywhere).join(
        map_batches(asked.select("row", "x"), query_block, QUERIES)
        .withColumn("across", F.pmod(F.xxhash64("asking"), F.lit(side)).cast("int")).withColumn("down", everywhere),
        ["width", "down", "across"])
    found = stored(pairs.mapInArrow(lambda batches: scan(batches, k), BOUNDS), "score-bounds")

    def scores(rows: DataFrame) -> DataFrame:
        queries = asked.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("x").alias("q"))
        pairs = rows.select("query", "row").join(exact.select("row", "id", "x"), "row").join(queries, "query")
        return map_batches(pairs, inner_products, SCORES)

    promising = Window.partitionBy("query").orderBy(F.desc("upper"), "row")
    first = found.withColumn("place", F.row_number().over(promising)).filter(F.col("place") <= k)
    floors = scores(first).groupBy("query").agg(F.min("score").alias("floor"))
    # With fewer than k rows in all, the floor is the smallest score there is, and no row lies below it.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return (scores(found.join(floors, "query").filter(F.col("upper") >= F.col("floor")))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches by inner product for every hundredth vector, among all other vectors."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
