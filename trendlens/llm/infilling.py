"""Fill-in-the-middle training texts: a document's middle is moved to its end, between markers.

A text is cut into units: a word with the white space before it, and white space
at the very end.  Two hashed cuts give prefix, middle and suffix, and another
hash decides the document's form:

- ``plain``: the text as it is;
- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.

Tasks cut texts into pieces of whole units, keyed by document and position in the
output.  One shuffle deals them by document and sorts them by position in the
same step, so that a reader meets every output from its first piece to its last,
however long it is, and needs no more memory than a batch of pieces.  Restoring
sorts the pieces of the same partition again, by their place in the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import map_batches, read_columns, text_bytes, words_of

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Shares of documents that are rearranged, and of those the ones whose suffix comes first, in percent.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Units in a piece at most.
PIECE_UNITS = 8192
#: Which part of the source comes first, second and third in the output; parts are prefix, middle, suffix.
ORDERS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}
PIECES = ("document long, place long, doc_id long, n long, form string, prefix_chars long, middle_chars long,"
          " text string")
DIGESTS = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string,"
           " restored_sha256 string")


def hashed(seed: int, group: int) -> Column:
    """One 32-bit number of a document: the given group of eight digits of its seeded SHA-256."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * group + 1, 8), 16, 10).cast("long")


def form(seed: int) -> Column:
    """How a document is arranged; texts that are empty or hold a marker stay plain."""
    text = F.coalesce("text", F.lit(""))
    marked = [F.contains(text, F.lit(m)) for m in MARKERS]
    plain = (text == "") | marked[0] | marked[1] | marked[2] | (hashed(seed, 2) % 100 >= REARRANGED)
    return F.when(plain, "plain").when(hashed(seed, 3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")


def cut(table: pa.Table) -> pa.Table:
    """The pieces of every text, with their places in the output."""
    data, offsets = text_bytes(table["text"])
    _, ends, first = words_of(data, offsets)
    words = np.diff(first)
    last = np.where(words > 0, ends[np.maximum(first[1:] - 1, 0)] if len(ends) else 0, offsets[:-1])
    n = words + (last < offsets[1:])  # white space at the end is a unit of its own

    def byte(row: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Where a text's first ``unit`` units end."""
        word = ends[np.clip(first[row] + unit - 1, 0, len(ends) - 1)] if len(ends) else offsets[row]
        return np.where(unit == 0, offsets[row], np.where(unit > words[row], offsets[row + 1], word))

    forms = np.array(table["form"].to_pylist(), object)
    plain = forms == "plain"
    cuts = np.stack([np.asarray(table[h]) % (n + 1) for h in ("h1", "h2")])
    low, high = np.where(plain, 0, cuts.min(axis=0)), np.where(plain, 0, cuts.max(axis=0))
    bounds = np.stack([np.zeros_like(n), low, high, n], axis=1)

    # All parts of all rows, then all pieces of all parts; a plain text is a single part, the last.
    row, part = np.divmod(np.arange(3 * len(n)), 3)
    kept = ~plain[row] | (part == 2)
    row, part = row[kept], part[kept]
    begin, end = bounds[row, part], bounds[row, part + 1]
    count = np.maximum(1, -(-(end - begin) // PIECE_UNITS))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, part, begin, end = (np.repeat(x, count) for x in (row, part, begin, end))
    begin = begin + nth * PIECE_UNITS
    places = np.append(byte(row, begin), len(data))
    texts = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))

    turn = np.stack([np.array([ORDERS[f].index(p) for f in forms], np.int64) for p in range(3)], axis=1)
    marks = np.where((nth == 0) & ~plain[row], np.array([PREFIX, MIDDLE, SUFFIX], object)[part], "")
    texts = pc.binary_join_element_wise(pa.array(marks.tolist(), pa.large_string()), texts,
                                        pa.scalar("", pa.large_string()))
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    rows = np.arange(len(n))
    sizes = [starts[byte(rows, b)] - starts[byte(rows, a)] for a, b in ((bounds[:, 0], low), (low, high))]
    chars = [pa.array(size, mask=plain).take(pa.array(row)) for size in sizes]
    own = table.select(["document", "doc_id"]).take(pa.array(row))
    return pa.table({"document": own["document"], "place": (turn[row, part] << 40) + nth, "doc_id": own["doc_id"],
                     "n": n[row], "form": pa.array(forms[row].tolist(), pa.string()), "prefix_chars": chars[0],
                     "middle_chars": chars[1], "text": texts.cast(pa.string())})


def rearrange(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The training text of every document in pieces, which follow each other by place.

    ``docs`` has doc_id and text; other columns are ignored.  Each row is a
    document of its own, numbered by ``document``, also if it repeats another
    or has no doc_id (which then counts as empty in the hashes).  A null text
    is empty.  ``n`` is the number of units; ``prefix_chars`` and
    ``middle_chars`` are null for plain texts.  All pieces of a document are
    in one partition, in order.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("document"), F.col("doc_id").cast("long"), "text",
                        form(seed).alias("form"), hashed(seed, 0).alias("h1"), hashed(seed, 1).alias("h2"))
    return map_batches(keyed, cut, PIECES).repartition("document").sortWithinPartitions("document", "place")


def restore(pieces: DataFrame) -> DataFrame:
    """The pieces of ``rearrange`` without markers and in the order of the source.

    The markers in the texts and the form tell which part a piece belongs to.
    A last row of each document, with place null, holds the digest of the
    whole output as its text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, digest, about = None, 0, hashlib.sha256(), None
        for batch in batches:
            places, texts, closed = [], [], []
            values = batch.column("text").cast(pa.binary()).to_pylist()
            for i, (document, place, form_, text) in enumerate(zip(
                    batch.column("document").to_pylist(), batch.column("place").to_pylist(),
                    batch.column("form").to_pylist(), values)):
                if document != now:
                    if now is not None:
                        closed.append(closing(batch.slice(i - 1, 1) if i else about, digest))
                    now, part, digest = document, 0, hashlib.sha256()
                digest.update(text)
                opened = OPENS.get(text[:3]) if form_ != "plain" else None
                if opened is not None:
                    part, text = opened, text[3:]
                places.append((part << 40) + (place & ((1 << 40) - 1)))
                texts.append(text)
            if len(batch):
                about = batch.slice(len(batch) - 1, 1)
                yield replaced(batch, places, texts)
                yield from closed
        if now is not None:
            yield closing(about, digest)

    return pieces.mapInArrow(run, PIECES).sortWithinPartitions("document", F.col("place").asc_nulls_last())


#: Part of the source that follows each marker.
OPENS = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}


def replaced(batch: pa.RecordBatch, places: list, texts: list) -> pa.RecordBatch:
    """The batch with other places and texts."""
    columns = dict(zip(batch.schema.names, batch.columns))
    columns |= {"place": pa.array(places, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def closing(row: pa.RecordBatch, digest) -> pa.RecordBatch:
    """The last row of a document."""
    return replaced(row, [None], [digest.hexdigest().encode()])


def read_back(pieces: DataFrame) -> DataFrame:
    """Digests of every document's output and of the text restored from it, fed piece by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            done, digests = [], []
            for i, (place, text) in enumerate(zip(batch.column("place").to_pylist(),
                                                  batch.column("text").cast(pa.binary()).to_pylist())):
                if place is None:
                    done.append(i)
                    digests.append((text.decode(), digest.hexdigest()))
                    digest = hashlib.sha256()
                else:
                    digest.update(text)
            own = batch.take(pa.array(done, pa.int64()))
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
            yield pa.RecordBatch.from_arrays(
                [own.column(c) for c in names] + [pa.array([d[k] for d in digests], pa.string()) for k in (0, 1)],
                names=[*names, "output_sha256", "restored_sha256"])

    return restore(pieces).mapInArrow(run, DIGESTS)


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document, read back from its training text."""
    return read_back(rearrange(read_columns(spark, data_dir, "documents", "doc_id", "text")))
