"""Near-duplicate documents by HyperMinHash and exact verification.

1. Every text becomes its set of distinct shingles and a sketch: compressed
   minima of many hash functions.  Texts with equal sets form a class, and only
   classes go on, so any number of copies costs one row.
2. Bands of registers are hashed.  Classes that share a band are candidates;
   each is tied to the first of its band, never to all others, and connected
   candidates form a group, inside which all links must lie.
3. A group's full sets meet once.  Register agreement, corrected for chance
   collisions, leaves out classes without a likely partner; for the others the
   exact intersections decide.  Large groups are cut into chunks, and every
   pair of chunks is compared in a task of its own.
4. Connected links give the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import (BASE, BASE_INVERSE, map_batches, mix, powers, read_columns, stored, text_bytes,
                                  word_hashes, words_of)
from trendlens.llm.graph import components

#: Words in a shingle, and in one for the preparation of a corpus.
SHINGLE = 4
CORPUS_SHINGLE = 5
#: Bands, and registers in each: two sets with Jaccard similarity 0.8 share no band once in 150,000 times.
BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
#: Least similarity of a link, in percent.
SIMILARITY = 80
#: Share of equal registers, after correction, below which a pair is not a link (five standard deviations under 0.8).
LIKELY = 0.6
#: Classes and shingles that meet in one task at most, from each of two chunks.
CHUNK_CLASSES, CHUNK_SHINGLES = 1500, 1_000_000
#: Bits of a register for the digits after the leading one; the rest counts leading zeros.
MANTISSA = 10


def shingle_sets(texts: pa.ChunkedArray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, ascending, and the first of each text (n + 1 values)."""
    data, offsets = text_bytes(texts)
    upper = (data >= 65) & (data <= 90)
    data = data + upper.astype(np.uint8) * 32
    starts, ends, first = words_of(data, offsets)
    words = word_hashes(data, starts, ends)
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), shingles)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    end = np.minimum(at + size, first[row + 1])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
    hashes = mix((sums[end] - sums[at]) * powers(BASE_INVERSE, len(words) + 1)[at] + (end - at).astype(np.uint64))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Compressed minima of every set under ``REGISTERS`` hash functions, 16 bits each.

    A register holds the number of leading zeros of the least hash and the
    ``MANTISSA`` bits after its leading one.
    """
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    odd = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(full), REGISTERS), np.uint64)
    scratch = np.empty_like(hashes)
    for k in range(REGISTERS):
        np.multiply(hashes, odd[k], out=scratch)
        least[:, k] = np.minimum.reduceat(scratch, first[full])
    # The exponent of a double gives the position of the leading one, its top digits the bits after it.
    bits = np.maximum(least >> np.uint64(11), np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(52) - ((bits >> np.uint64(52)) - np.uint64(1023))
    out[full] = (zeros << np.uint64(MANTISSA)) | ((bits >> np.uint64(52 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1))
    return out


def fingerprints(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits for every set that equal sets share, as bytes."""
    out = np.zeros((len(first) - 1, 2), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full, 0] = np.add.reduceat(mix(hashes), first[full])
        out[full, 1] = np.add.reduceat(mix(hashes + np.uint64(BASE)), first[full])
    return out.view("V16")[:, 0]


def sketch(texts: DataFrame, size: int) -> DataFrame:
    """id, size of the shingle set, its fingerprint, and its registers, for every row of (id, text)."""
    def step(table: pa.Table) -> pa.Table:
        hashes, first = shingle_sets(table["text"], size)
        packed = registers(hashes, first)
        return pa.table({"id": table["id"], "n_shingles": np.diff(first).astype(np.int64),
                         "same": pa.array(fingerprints(hashes, first).tolist(), pa.binary()),
                         "registers": pa.array([r.tobytes() for r in packed], pa.binary())})

    return map_batches(texts, step, "id long, n_shingles long, same binary, registers binary")


def band_keys(sketches: DataFrame) -> DataFrame:
    """One row for each class and band: same and the hash of the band's number and registers."""
    width = 2 * ROWS
    keys = F.array(*(F.xxhash64(F.lit(b), F.substring("registers", b * width + 1, width)) for b in range(BANDS)))
    return sketches.select("same", F.explode(keys).alias("band"))


def groups(classes: DataFrame) -> DataFrame:
    """same and group of every class that shares a band with another one."""
    bands = band_keys(classes)
    shared = stored(bands.groupBy("band").agg(F.min("same").alias("a"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "bands")
    # A class is tied to the smallest of its partners, and so are the others, which most of a group have in common.
    partners = bands.join(shared, "band").groupBy("same").agg(F.min("a").alias("a"), F.collect_set("a").alias("others"))
    ties = partners.select("a", F.explode(F.array_union("others", F.array("same"))).alias("b"))
    return components(ties).toDF("same", "group")


def linked(sets: list[np.ndarray], packed: np.ndarray) -> np.ndarray:
    """For each set the first one it is connected with by links; itself if there is none."""
    count = len(sets)
    label = np.arange(count)
    equal = np.zeros((count, count), np.float32)
    for k in range(REGISTERS):
        equal += packed[:, k, None] == packed[None, :, k]
    chance = 2.0 ** -MANTISSA
    likely = (equal / REGISTERS - chance) / (1 - chance) >= LIKELY
    np.fill_diagonal(likely, False)
    own = np.flatnonzero(likely.any(axis=1))
    if not len(own):
        return label
    sizes = np.array([len(sets[i]) for i in own])
    values, column, seen = np.unique(np.concatenate([sets[i] for i in own]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(own)), sizes)
    column, row = (np.cumsum(seen > 1) - 1)[column][seen[column] > 1], row[seen[column] > 1]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(own), len(own)), np.float32)
    step = max(64, (4 << 20) // len(own))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        part = np.zeros((len(own), min(step, int(column[-1]) + 1 - at)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        shared += part @ part.T
    link = shared * (100 + SIMILARITY) >= SIMILARITY * (sizes[:, None] + sizes)
    near = np.arange(len(own))
    while True:  # the smallest label around each, until none changes
        after = np.where(link, near[None, :], len(own)).min(axis=1)
        after = np.minimum(near, after)
        after = after[after]
        if (after == near).all():
            break
        near = after
    label[own] = own[near]
    return label


def links(texts: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Edges (a, b) between fingerprints that connect the linked classes of every group.

    ``texts`` has id and text; ``members`` has id, same, n_shingles and group.
    """
    chunks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_CLASSES), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    placed = stored(members.join(chunks, "group").select(
        "id", "same", "group", "chunks", F.pmod(F.xxhash64("same"), "chunks").cast("int").alias("chunk")), "members")

    def to_sets(table: pa.Table) -> pa.Table:
        hashes, first = shingle_sets(table["text"], size)
        found = fingerprints(hashes, first).tolist()
        own = [i for i, same in enumerate(table["same"].to_pylist()) if same == found[i]]
        sets = pa.array([hashes[first[i]:first[i + 1]].tobytes() for i in own], pa.binary())
        return table.drop(["text"]).take(pa.array(own, pa.int64())).append_column("hashes", sets)

    # One plan at every size, so that shuffled data grows in step with the texts.
    sets = map_batches(texts.join(placed.hint("shuffle_hash"), "id").select("same", "group", "chunks", "chunk", "text"), to_sets,
                       "same binary, group binary, chunks int, chunk int, hashes binary")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    sets = sets.withColumn("other", other).select(
        "group", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "same", "hashes")

    def verify(table: pa.Table) -> pa.Table:
        names, first = np.unique(np.array(table["same"].to_pylist(), object), return_index=True)
        own = [np.frombuffer(table["hashes"][i].as_py(), np.uint64) for i in first.tolist()]
        packed = registers(np.concatenate(own), np.cumsum([0] + [len(x) for x in own]))
        label = linked(own, packed)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": pa.array(names[label[joined]].tolist(), pa.binary()),
                         "b": pa.array(names[joined].tolist(), pa.binary())})

    return sets.groupBy("group", "low", "high").applyInArrow(verify, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Component of every document under links of at least ``SIMILARITY`` percent.

    ``docs`` has doc_id and text.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (doc_id = component_id), one
    row for each row of ``docs``.  Words are compared without the case of A-Z;
    a text of fewer than ``size`` words is one shingle; one without words is
    linked with nothing.  Rows that repeat a doc_id keep their own texts.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    sketches = stored(sketch(texts, size), "sketches")
    classes = stored(sketches.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")),
        "classes")
    members = classes.drop("registers").join(groups(classes), "same")
    connected = components(links(texts, members, size)).toDF("same", "component")
    first = classes.select("same", "id").join(connected, "same", "left").withColumn(
        "component", F.coalesce("component", "same"))
    smallest = first.groupBy("component").agg(F.min("id").alias("component_id"))
    first = stored(first.join(smallest, "component").select("same", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return sketches.join(first, "same", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"))
