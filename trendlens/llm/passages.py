"""Removal of word passages that an earlier document already has.

A passage is ``WINDOW`` consecutive words.  Hashing every window would cost as
much as the texts, so short anchors are hashed first, and only at positions
whose remainder modulo ``PERIOD`` lies in a difference cover: for any two
positions some offset below the period moves both onto the cover, so two equal
windows always share an anchor.  Around anchors that several documents have,
the match is extended: there all windows are hashed and compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.blocks import ANSWER, ASKED, answers, by_range, in_blocks, ordered, pack, rows, unpack
from trendlens.llm.common import (BASE, BASE_INVERSE, mix, powers, read_columns, text_bytes, word_hashes, words_of)

WINDOW = 50
#: Every remainder modulo PERIOD is a difference of two members of COVER.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1
NO_DOC = np.iinfo(np.int64).max


class Words:
    """The words of a block: their hashes, and the document and position of each."""

    def __init__(self, table: pa.Table) -> None:
        data, offsets = text_bytes(table["text"])
        starts, ends, self.first = words_of(data, offsets)
        hashes = word_hashes(data, starts, ends)
        self.count = len(hashes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, self.count), dtype=np.uint64)])
        self.back = powers(BASE_INVERSE, self.count + 1)
        lengths = np.diff(self.first)
        self.doc = np.repeat(np.asarray(table["doc_id"].combine_chunks().fill_null(NO_DOC)), lengths)
        self.position = np.arange(self.count) - np.repeat(self.first[:-1], lengths)
        self.left = np.repeat(self.first[1:], lengths) - np.arange(self.count)

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each position."""
        return mix((self.sums[at + size] - self.sums[at]) * self.back[at])

    def anchors(self) -> np.ndarray:
        """Positions on the cover from which an anchor fits, in documents as long as a window."""
        on_cover = np.isin(np.arange(PERIOD), COVER)[self.position % PERIOD]
        return np.flatnonzero(on_cover & (self.left >= ANCHOR) & (self.position + self.left >= WINDOW))


def ask_anchors(table: pa.Table, ranges: int) -> pa.Table:
    """The block's distinct anchors; the lowest bit tells whether several of its documents have one."""
    words = Words(ordered(table))
    at = words.anchors()
    hashes, doc = words.hashes(at, ANCHOR) & ~np.uint64(1), words.doc[at]
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    if len(first):
        several = np.maximum.reduceat(doc, first) != np.minimum.reduceat(doc, first)
        hashes = hashes[first] | several.astype(np.uint64)
    found = list(by_range(hashes, ranges))
    block = table["block"][0].as_py()
    return rows(ASKED, [r for r, _ in found], [block] * len(found), [pack(hashes[s]) for _, s in found])


def shared_anchors(table: pa.Table) -> pa.Table:
    """For every block its anchors that several documents have."""
    asked = table["block"].to_pylist()
    parts = [unpack(p, 1)[0] for p in table["packed"].to_pylist()]
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    _, same, seen = np.unique(keys >> np.uint64(1), return_inverse=True, return_counts=True)
    shared = (seen[same] > 1) | (keys & np.uint64(1)).astype(bool)
    return answers(owner[shared], asked, keys[shared] & ~np.uint64(1))


def ask_windows(table: pa.Table, answer: pa.Table, ranges: int) -> pa.Table:
    """The block's distinct windows around shared anchors, with the smallest and largest document of each."""
    if not table.num_rows or not answer.num_rows:
        return rows(ASKED, [], [], [])
    words = Words(ordered(table))
    shared = np.sort(np.concatenate([unpack(p, 1)[0] for p in answer["packed"].to_pylist()]))
    at = words.anchors()
    hashes = words.hashes(at, ANCHOR) & ~np.uint64(1)
    at = at[shared[np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)] == hashes]
    # A window that holds the anchor starts up to PERIOD - 1 words before it.
    change = np.zeros(words.count + 1, np.int64)
    np.add.at(change, np.maximum(at - PERIOD + 1, at - words.position[at]), 1)
    np.add.at(change, at + 1, -1)
    at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (words.left >= WINDOW))
    if not len(at):
        return rows(ASKED, [], [], [])
    hashes, doc = words.hashes(at, WINDOW), words.doc[at]
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    low, high = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
    hashes = hashes[first]
    found = list(by_range(hashes, ranges))
    block = table["block"][0].as_py()
    return rows(ASKED, [r for r, _ in found], [block] * len(found), [pack(hashes[s], low[s], high[s]) for _, s in found])


def earlier_windows(table: pa.Table) -> pa.Table:
    """For every block its windows that also start in a smaller document than one of its own, with the smallest."""
    asked = table["block"].to_pylist()
    parts = [unpack(p, 3) for p in table["packed"].to_pylist()]
    owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    keys = np.concatenate([p[0] for p in parts])
    low, high = (np.concatenate([p[k] for p in parts]).view(np.int64) for k in (1, 2))
    values, same = np.unique(keys, return_inverse=True)
    smallest = np.full(len(values), NO_DOC)
    np.minimum.at(smallest, same, low)
    later = smallest[same] < high
    return answers(owner[later], asked, keys[later], smallest[same][later])


def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
    """The block's documents without the words that earlier documents' windows cover."""
    table = ordered(table)
    words = Words(table)
    gone = np.zeros(words.count, bool)
    if answer.num_rows and words.count:
        parts = [unpack(p, 2) for p in answer["packed"].to_pylist()]
        keys, smallest = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).view(np.int64)
        order = np.argsort(keys)
        keys, smallest = keys[order], smallest[order]
        at = np.flatnonzero(words.left >= WINDOW)
        hashes = words.hashes(at, WINDOW)
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        at = at[(keys[place] == hashes) & (smallest[place] < words.doc[at])]
        change = np.zeros(words.count + WINDOW + 1, np.int64)
        change[at] += 1
        change[at + WINDOW] -= 1
        gone = np.cumsum(change)[:words.count] > 0
    kept = []
    for text, a, b in zip(table["text"].cast(pa.binary()).to_pylist(), words.first, words.first[1:]):
        own = (text or b"").split()
        kept.append(b" ".join(compress(own, ~gone[a:b]) if gone[a:b].any() else own))
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(words.first).astype(np.int64),
                     "n_removed": removed.astype(np.int64), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words of windows that also start in a document with a smaller doc_id.

    ``docs`` has doc_id and text.  Returns doc_id, n_words, n_removed and kept,
    the words left joined by single spaces, for every row.  Windows are judged
    on the input.  A null text has no words; a null doc_id counts as the
    largest; rows with the same doc_id do not remove each other's words.
    """
    texts, ranges = in_blocks(docs.select("doc_id", "text"))
    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda t: ask_anchors(t, ranges), ASKED)
    shared = anchors.groupBy("range").applyInArrow(shared_anchors, ANSWER)
    windows = blocks.cogroup(shared.groupBy("block")).applyInArrow(lambda t, a: ask_windows(t, a, ranges), ASKED)
    earlier = windows.groupBy("range").applyInArrow(earlier_windows, ANSWER)
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document's words once passages of earlier documents are removed."""
    kept = without_repeated_passages(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
