"""Whitening of embeddings: uncorrelated coordinates of unit variance along the main components.

Vectors are put on an integer grid, so that sums and differences from the mean
are exact however far the vectors lie from zero.  Then:

1. Every task reduces its centred rows to a triangular factor, block by block;
   factors are merged two and two, so no step holds more than a block of rows.
   The last factor R satisfies R'R = covariance, without ever squaring the data.
2. Householder reflections turn R into a bidiagonal matrix.
3. The differential quotient-difference algorithm with shifts (Fernando and
   Parlett, 1994) finds its singular values to high relative accuracy.
4. Twisted factorisations (Dhillon and Parlett, 2004) give the vector of each,
   and the reflections carry it back to the space of the embeddings.

Steps 2 to 4 work on one matrix as wide as a vector, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import map_batches, read_columns, stored

#: Steps of the grid for a difference of 1, and the place of zero on it.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
EPS = np.finfo(float).eps
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double,"
          " identity_error double")


# ---------------------------------------------------------------- the decomposition of one small matrix

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor W of a square matrix: r = U B W', U and W orthogonal."""
    r, d = r.copy(), len(r)
    w = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else None

    for k in range(d):
        v = reflector(r[k:, k])
        if v is not None:
            r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < d - 2:
            v = reflector(r[k, k + 1:])
            if v is not None:
                r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
                w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), w


def dqds(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of the bidiagonal matrix with squared entries ``q`` (positive) and ``e``."""
    q, e, total, found = q.tolist(), [*e.tolist(), 0.0], 0.0, []

    def transform(shift: float) -> tuple[list[float], list[float], list[float]]:
        n, d = len(q), q[0] - shift
        new_q, new_e, seen = [0.0] * n, [0.0] * n, [d]
        for i in range(n - 1):
            new_q[i] = d + e[i]
            ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
            new_e[i] = e[i] * ratio
            d = d * ratio - shift
            seen.append(d)
        new_q[-1] = d
        return new_q, new_e, seen

    while q:
        while len(q) > 1 and e[len(q) - 2] <= EPS ** 2 * (total + q[-1]):
            found.append(total + max(q.pop(), 0.0))
            e.pop()
            e[-1] = 0.0
        if len(q) == 1:
            found.append(total + max(q.pop(), 0.0))
            break
        q, e, seen = transform(0.0)
        # The values d of a step without shift bound the least value from below by 1 / sum(1 / d).
        shift = (1 - 4 * len(q) * EPS) / sum(1 / d for d in seen) if min(seen) > 0 else 0.0
        while shift > EPS * total:
            new_q, new_e, seen = transform(shift)
            if min(seen) >= 0:
                q, e, total = new_q, new_e, total + shift
                break
            shift /= 4
    return found


def twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for ``value``; ``a`` and ``b`` are the entries of B.

    The factorisations from the top and from the bottom are joined where the
    remaining pivot is least.
    """
    n = len(a)
    diagonal, beside = a ** 2 + np.concatenate([[0], b ** 2]), a[:-1] * b
    tiny = np.finfo(float).tiny / EPS
    down, up = diagonal - value, diagonal - value
    for i in range(1, n):
        down[i] -= beside[i - 1] ** 2 / (down[i - 1] or tiny)
    for i in range(n - 2, -1, -1):
        up[i] -= beside[i] ** 2 / (up[i + 1] or tiny)
    k = int(np.argmin(np.abs(down + up - (diagonal - value))))
    z = np.zeros(n)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -beside[i] * z[i + 1] / (down[i] or tiny)
    for i in range(k + 1, n):
        z[i] = -beside[i - 1] * z[i - 1] / (up[i] or tiny)
    return z / np.linalg.norm(z)


def principal(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of r'r, at most ``count`` and none that is zero, and their unit vectors as columns.

    Where entries beside the diagonal vanish, the matrix falls into blocks,
    which are solved alone.  Vectors of equal values are made orthogonal.
    """
    scale = np.abs(r).max() if r.size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((len(r), 0))
    a, b, w = bidiagonal(r / scale)
    size = max(np.abs(a).max(), np.abs(b).max(initial=0))
    a = np.where(np.abs(a) < EPS ** 2 * size, EPS ** 2 * size, a)
    ends = np.flatnonzero(np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1
    pairs = []
    for low, high in zip([0, *ends], [*ends, len(a)]):
        pairs += [(value, low, high) for value in dqds(a[low:high] ** 2, b[low:high - 1] ** 2)]
    pairs.sort(key=lambda p: (-p[0], p[1]))
    least = (len(r) * EPS) ** 2 * pairs[0][0]
    pairs = [p for p in pairs[:count] if p[0] > least]
    vectors = np.zeros((len(r), len(pairs)))
    for j, (value, low, high) in enumerate(pairs):
        vectors[low:high, j] = twisted(a[low:high], b[low:high - 1], value)
    vectors, signs = np.linalg.qr(vectors)
    return np.array([p[0] for p in pairs]) * scale ** 2, w @ (vectors * np.sign(np.diag(signs)))


# ---------------------------------------------------------------- work on all vectors

def on_grid(vectors: DataFrame, vector: str) -> DataFrame:
    """The vectors without null or non-finite entries, with column ``x`` on the grid; empty ones are left out."""
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(value) > 0)
    return vectors.filter(F.coalesce(sound, F.lit(False))).withColumn(
        "x", F.transform(value, lambda c: F.floor(c * GRID).cast("long") + ORIGIN))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return np.asarray(column.combine_chunks().flatten()).reshape(len(column), -1)


def gathered(df: DataFrame, step, merge) -> np.ndarray | None:
    """``merge`` over the matrices that ``step`` makes of all batches; none for no rows.

    Tasks merge what they read, a few tasks merge their results, and one row
    reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch], make) -> Iterator[pa.RecordBatch]:
        result = None
        for batch in batches:
            if batch.num_rows:
                for own in make(pa.Table.from_batches([batch])):
                    result = own if result is None else merge(result, own)
        if result is not None:
            yield pa.RecordBatch.from_pydict({"part": [result.tobytes()], "type": [result.dtype.str], "width": [result.shape[-1]]},
                                             schema=PART)

    again = lambda table: [unpacked(r) for r in table.to_pylist()]
    parts = df.mapInArrow(lambda b: run(b, lambda table: [step(table)]), "part binary, type string, width int")
    few = max(1, int(df.sparkSession.sparkContext.defaultParallelism ** 0.5))
    for count in (few, 1):
        parts = parts.repartition(count).mapInArrow(lambda b: run(b, again), "part binary, type string, width int")
    row = parts.first()
    return unpacked(row.asDict()) if row else None


PART = pa.schema([("part", pa.binary()), ("type", pa.string()), ("width", pa.int32())])


def unpacked(row: dict) -> np.ndarray:
    return np.frombuffer(row["part"], row["type"]).reshape(-1, row["width"])


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of up to ``count`` components.

    ``vectors`` has vec_id and ``vector``, all of one length; other columns are
    ignored.  Means and covariances count each distinct grid vector once, so
    copies carry no weight, but every row gets its coordinates.  Rows whose
    vector is null, empty or holds a null or non-finite entry give no row.
    Components are numbered by falling variance; those without any are left
    out, so equal vectors alone give no rows.

    deviation is the squared distance from the mean times n squared, exact
    within 64 bits; explained is the component's share of all variance;
    identity_error is the largest difference between the measured covariance
    of the whitened vectors and the identity.
    """
    rows = on_grid(vectors, vector).select(F.col("vec_id").cast("long"), "x")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = gathered(distinct, lambda t: np.append(matrix(t["x"]).sum(axis=0), t.num_rows)[None, :], np.add)
    empty = vectors.sparkSession.createDataFrame([], RESULT)
    if sums is None:
        return empty
    total, n = sums[0, :-1], int(sums[0, -1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    triangle = lambda rows: np.linalg.qr(rows, mode="r")
    r = gathered(distinct, lambda t: triangle(centred(matrix(t["x"]))), lambda a, b: triangle(np.vstack([a, b])))
    r = triangle(np.vstack([r, np.zeros((r.shape[1], r.shape[1]))])) / np.sqrt(n)
    values, directions = principal(r, count)
    if not len(values):
        return empty
    project = directions / np.sqrt(values)
    explained = values / (r ** 2).sum()

    def products(table: pa.Table) -> np.ndarray:
        own = centred(matrix(table["x"])) @ project
        return own.T @ own

    error = float(np.abs(gathered(distinct, products, np.add) / n - np.eye(len(values))).max())

    def coordinates(table: pa.Table) -> pa.Table:
        x, k = matrix(table["x"]), len(values)
        each = lambda values: np.repeat(values, k)
        return pa.table({
            "vec_id": table["vec_id"].take(pa.array(each(np.arange(len(x))))),
            "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(x) * k, n),
            "deviation": each(((n * x - total) ** 2).sum(axis=1)), "whitened": (centred(x) @ project).ravel(),
            "explained": np.tile(explained, len(x)), "identity_error": np.full(len(x) * k, error)})

    return map_batches(rows, coordinates, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whiten(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"))
