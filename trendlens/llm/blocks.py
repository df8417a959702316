"""Blocks of documents that exchange keys to learn what other blocks hold.

Documents are dealt to blocks of a few megabytes by doc_id.  A block emits its
distinct keys once, however often they occur in it, so no key has more entries
than there are blocks.  The keys travel packed in arrays, by range of the key;
the answers come back to the block that asked.  All steps read the documents
from one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, on average.
BLOCK_BYTES = 3 << 20
#: A block's keys of one range, packed; and the answer to a block.
ASKED = "range long, block long, packed binary"
ANSWER = "block long, packed binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, text) with the block of each row, and the number of blocks, which also suits the key ranges."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(32, -(-size // BLOCK_BYTES))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))), blocks


def ordered(table: pa.Table) -> pa.Table:
    """A block's rows in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of 64-bit values, equally long, with bytes of equal weight side by side, which compresses well."""
    return b"".join(np.ascontiguousarray(a.view(np.uint8).reshape(-1, 8).T).tobytes() for a in arrays)


def unpack(packed: bytes, count: int, kind: type = np.uint64) -> list[np.ndarray]:
    """The ``count`` arrays of ``pack``."""
    planes = np.frombuffer(packed, np.uint8).reshape(count, 8, -1)
    return [np.ascontiguousarray(p.T).view(kind)[:, 0] for p in planes]


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The ranges of ascending 64-bit keys, and where the keys of each lie."""
    width = np.uint64(2 ** 64 // ranges + 1)
    found = keys // width
    cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(keys) else np.zeros(0, np.int64)
    for a, b in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(found[a]), slice(int(a), int(b))


def rows(schema: str, *columns: list) -> pa.Table:
    """A table of ``schema`` (long and binary columns) from lists."""
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(list(values), pa.int64() if kind == "long" else pa.binary())
                     for (name, kind), values in zip(fields, columns)})


def answers(owner: np.ndarray, asked: list[int], *arrays: np.ndarray) -> pa.Table:
    """One packed answer for each block that has one; ``owner`` is a position in ``asked``."""
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(asked) + 1))
    own = [(block, order[a:b]) for block, a, b in zip(asked, cuts, cuts[1:]) if b > a]
    return rows(ANSWER, [block for block, _ in own], [pack(*(x[at] for x in arrays)) for _, at in own])
