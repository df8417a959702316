"""Removal of long strings that occur more than once, by sorted suffixes.

A string of ``LENGTH`` bytes is found again wherever its copy stands if both
are looked at from the same place inside.  That place is the anchor: of all
short strings in the window, the one with the smallest hash.  A run of windows
with one anchor is one stretch of text, so a block holds one suffix for about
every hundred bytes.

1. Blocks exchange the hashes of their anchors; suffixes whose anchor occurs
   once are settled.
2. Each block keeps the places of suffixes that it has several times: all their
   windows are repeated.  It sorts the distinct ones and sends them front-coded, only
   what differs from the one before, so a run of one byte is a single suffix.  A range of anchors merges the sorted runs of
   all blocks with a loser tree that carries the length of the common prefix
   with the last output, so no known prefix is compared again, and equal
   suffixes fall together.
3. Among the distinct suffixes of an anchor, the windows inside decide which
   of them occur again.  Blocks get back the places of their repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.blocks import ANSWER, ASKED, answers, by_range, in_blocks, ordered, pack, rows, unpack
from trendlens.llm.common import BASE, BASE_INVERSE, mix, powers, read_columns, span_hashes, text_bytes

#: Bytes of a string that counts when it occurs again.
LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 48
#: Bytes of text looked at together.
PIECE = 1 << 17
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Bits of an anchor's order value that hold its place in the block.
PLACE_BITS = 31


def gram_hashes(data: np.ndarray, size: int, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from every place where they fit; ``ahead`` and ``back`` are powers of the base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * ahead[:len(data)], out=sums[1:])
    found = sums[size:] - sums[:-size]
    found *= back[:len(found)]
    return mix(found)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of both directions in steps of ``width``."""
    count = len(values)
    padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:count] = values
    steps = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(steps, axis=1).ravel()
    back = np.minimum.accumulate(steps[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count - width + 1], ahead[width - 1:count])


class Suffixes:
    """The runs of windows of a block that share an anchor: first window, number of windows, anchor's hash."""

    def __init__(self, table: pa.Table) -> None:
        self.data, offsets = text_bytes(table["text"])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        longest = int(max(PIECE, np.diff(offsets).max(initial=0)))
        ahead, back = powers(BASE, longest), powers(BASE_INVERSE, longest)
        a = 0
        while a < len(offsets) - 1:  # pieces of whole texts, small enough for the processor's cache
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + PIECE, "right")) - 1)
            piece = self.data[offsets[a]:offsets[b]]
            if len(piece) >= LENGTH:
                found.append(self.runs(piece, offsets[a:b + 1] - offsets[a], int(offsets[a]), ahead, back))
            a = b
        self.start, self.windows, self.key = map(np.concatenate, zip(*found))

    def runs(self, data: np.ndarray, offsets: np.ndarray, base: int, ahead: np.ndarray,
             back: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs within one piece of the block."""
        whole = np.ones(len(data) - LENGTH + 1, bool)
        for end in offsets[1:-1].tolist():  # no window crosses the end of a text
            whole[max(0, end - LENGTH + 1):end] = False
        at = np.flatnonzero(whole)
        hashes = gram_hashes(data, ANCHOR, ahead, back)
        order = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        anchor = sliding_minimum(order, LENGTH - ANCHOR + 1)[at] & np.uint64((1 << PLACE_BITS) - 1)
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else at
        # Anchors have small hashes; mixed once more they spread over all values.
        key = mix(hashes[anchor[first].astype(np.int64)] + np.uint64(BASE))
        return at[first] + base, np.diff(np.append(first, len(at))), key


def ask_anchors(table: pa.Table, ranges: int) -> pa.Table:
    """The block's distinct anchors; the lowest bit tells whether it has one several times."""
    own = np.sort(Suffixes(ordered(table)).key & ~np.uint64(1))
    keys, seen = np.unique(own, return_counts=True)
    keys |= (seen > 1).astype(np.uint64)
    found = list(by_range(keys, ranges))
    return rows(ASKED, [r for r, _ in found], [table["block"][0].as_py()] * len(found), [pack(keys[s]) for _, s in found])


def repeated_anchors(table: pa.Table) -> pa.Table:
    """For every block its anchors that occur more than once."""
    asked = table["block"].to_pylist()
    parts = [unpack(p, 1)[0] for p in table["packed"].to_pylist()]
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    _, same, seen = np.unique(keys >> np.uint64(1), return_inverse=True, return_counts=True)
    again = (seen[same] > 1) | (keys & np.uint64(1)).astype(bool)
    return answers(owner[again], asked, keys[again] & ~np.uint64(1))


def front_code(suffixes: list[bytes]) -> tuple[np.ndarray, bytes]:
    """For sorted suffixes the length of the prefix shared with the one before, and all remaining bytes."""
    shared = np.zeros(len(suffixes), np.int64)
    rest = []
    before = b""
    for i, suffix in enumerate(suffixes):
        shared[i] = n = common_prefix(before, suffix, 0)
        rest.append(suffix[n:])
        before = suffix
    return shared, b"".join(rest)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes already."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 16
    while a[known:known + step] == b[known:known + step]:
        known += step
        step *= 2
    while step > 1:  # the difference lies within the next ``step`` bytes
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known += step
    return known


class Run:
    """A sorted run while it is decoded: its next suffix and the prefix that it shares with the last output."""

    def __init__(self, shared: list[int], lengths: list[int], rest: bytes) -> None:
        self.shared, self.lengths, self.rest = shared, lengths, rest
        self.next, self.at = 0, 0
        self.suffix: bytes | None = b""
        self.known = 0
        self.advance()

    def advance(self) -> None:
        """To the following suffix; what it shares with the one just put out is known from the front coding."""
        i = self.next
        if i == len(self.shared):
            self.suffix = None
            return
        self.known = self.shared[i]
        more = self.lengths[i] - self.known
        self.suffix = self.suffix[:self.known] + self.rest[self.at:self.at + more]
        self.at += more
        self.next += 1


def play(a: int, b: int, runs: list[Run]) -> tuple[int, int]:
    """Winner and loser of two runs; only bytes past the prefixes known from the last output are compared."""
    x, y = runs[a], runs[b]
    if x.suffix is None or y.suffix is None:
        return (b, a) if x.suffix is None else (a, b)
    if x.known != y.known:
        return (a, b) if x.known > y.known else (b, a)
    n = common_prefix(x.suffix, y.suffix, x.known)
    if x.suffix[n:n + 1] <= y.suffix[n:n + 1]:
        y.known = n
        return a, b
    x.known = n
    return b, a


def merge(runs: list[Run]) -> Iterator[tuple[int, int, bytes, int]]:
    """All suffixes in order: run, position in it, suffix, and the prefix shared with the suffix before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [Run([], [], b"") for _ in range(size - len(runs))]
    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1], runs)
    best = winners[1] if size > 1 else 0
    while runs[best].suffix is not None:
        run = runs[best]
        yield best, run.next - 1, run.suffix, run.known
        run.advance()
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node], runs)
            node >>= 1


def ask_suffixes(table: pa.Table, answer: pa.Table, ranges: int) -> pa.Table:
    """The block's distinct suffixes with repeated anchors, sorted and front-coded, by range of the anchor.

    A suffix begins with its anchor's hash, so that suffixes of one anchor stay
    together.  The places of suffixes that the block has several times travel
    in a row of their own, with a negative range that no other block uses.
    """
    if not table.num_rows or not answer.num_rows:
        return rows(ASKED, [], [], [])
    own = Suffixes(ordered(table))
    repeated = np.sort(np.concatenate([unpack(p, 1)[0] for p in answer["packed"].to_pylist()]))
    key = own.key & ~np.uint64(1)
    chosen = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)] == key)
    ends = own.start + own.windows + LENGTH - 1
    _, first, same, seen = np.unique(span_hashes(own.data, own.start[chosen], ends[chosen]),
                                     return_index=True, return_inverse=True, return_counts=True)
    block = table["block"][0].as_py()
    out = []
    if (seen > 1).any():
        out.append((-1 - block, pack(*stretches(own, chosen[seen[same] > 1]))))
    chosen, times = chosen[first], np.minimum(seen, 2)
    by_key = np.argsort(key[chosen], kind="stable")
    chosen, times = chosen[by_key], times[by_key]
    text = own.data.tobytes()
    for r, part in by_range(key[chosen], ranges):
        mine = chosen[part]
        suffixes = [k + text[a:b] for k, a, b in zip(
            [k.tobytes() for k in key[mine].astype(">u8")], own.start[mine].tolist(), ends[mine].tolist())]
        order = sorted(range(len(mine)), key=suffixes.__getitem__)
        suffixes = [suffixes[i] for i in order]
        shared, rest = front_code(suffixes)
        head = pack(own.start[mine][order], shared, np.array([len(s) for s in suffixes], np.int64), times[part][order])
        out.append((r, len(mine).to_bytes(8, "little") + head + rest))
    return rows(ASKED, [r for r, _ in out], [block] * len(out), [p for _, p in out])


def stretches(own: Suffixes, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of the stretches that ascending suffixes make up."""
    start, end = own.start[chosen], own.start[chosen] + own.windows[chosen]
    opens = np.flatnonzero(np.r_[True, start[1:] != end[:-1]])
    return start[opens], end[np.r_[opens[1:] - 1, len(end) - 1]] - start[opens]


def repeated_windows(table: pa.Table) -> pa.Table:
    """For every block the places of its windows that occur more than once, as starts and lengths of runs."""
    asked = table["block"].to_pylist()
    if table["range"][0].as_py() < 0:  # places that the block itself found repeated
        return rows(ANSWER, asked, table["packed"].to_pylist())
    runs, starts, times = [], [], []
    for packed in table["packed"].to_pylist():
        count = int.from_bytes(packed[:8], "little")
        start, shared, lengths, seen = unpack(packed[8:8 + 32 * count], 4, np.int64)
        runs.append(Run(shared.tolist(), lengths.tolist(), packed[8 + 32 * count:]))
        starts.append(start)
        times.append(seen)
    distinct: list[bytes] = []
    owner, position, which = [], [], []
    for run, i, suffix, shared in merge(runs):
        if not distinct or shared != len(suffix) or len(distinct[-1]) != shared:
            distinct.append(suffix)
        owner.append(run)
        position.append(i)
        which.append(len(distinct) - 1)
    which = np.array(which)
    sent = np.cumsum([0] + [len(s) for s in starts])[np.array(owner)] + np.array(position)
    copies = np.bincount(which, np.concatenate(times)[sent], len(distinct))
    # Windows of the distinct suffixes, behind the eight bytes of the anchor's hash.
    lengths = np.array([len(s) for s in distinct])
    windows = lengths - 8 - LENGTH + 1
    first = np.cumsum(windows) - windows
    of = np.repeat(np.arange(len(distinct)), windows)
    at = np.arange(len(of)) - first[of] + (np.cumsum(lengths) - lengths)[of] + 8
    hashes = span_hashes(np.frombuffer(b"".join(distinct), np.uint8), at, at + LENGTH)
    order = np.argsort(hashes, kind="stable")
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    group = np.cumsum(new) - 1
    again = np.empty(len(of), bool)
    again[order] = (np.bincount(group, copies[of][order]) > 1)[group]
    # Runs of repeated windows within each distinct suffix, for each of its occurrences.
    opens = np.flatnonzero(again & np.r_[True, ~again[:-1] | (of[1:] != of[:-1])])
    closes = np.flatnonzero(again & np.r_[~again[1:] | (of[1:] != of[:-1]), True])
    per = np.bincount(of[opens], minlength=len(distinct))
    begin = np.cumsum(per) - per
    repeat = per[which]
    source = np.repeat(np.arange(len(which)), repeat)
    span = np.arange(len(source)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + begin[which[source]]
    place = np.concatenate(starts)[sent[source]]
    return answers(np.array(owner)[source], asked, place + opens[span] - first[of[opens[span]]], closes[span] - opens[span] + 1)


def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
    """The block's documents without the bytes that repeated windows cover."""
    table = ordered(table)
    data, offsets = text_bytes(table["text"])
    change = np.zeros(len(data) + 1, np.int64)
    for packed in answer["packed"].to_pylist():
        start, windows = unpack(packed, 2, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + windows + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    inner = offsets[offsets < len(data)]
    opens[inner] = gone[inner]
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets]).astype(np.int64)
    n_bytes, n_removed = np.diff(offsets), count(gone)
    kept = data[~gone].tobytes()
    ends = np.cumsum(n_bytes - n_removed)
    return pa.table({"doc_id": table["doc_id"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": count(opens),
                     "kept": pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any string of ``LENGTH`` bytes that also starts anywhere else.

    ``docs`` has doc_id and text.  Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the remaining bytes joined, for every row.
    Strings lie within one text, may overlap, and are judged on the input; a
    null text is empty.
    """
    texts, ranges = in_blocks(docs.select("doc_id", "text"))
    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda t: ask_anchors(t, ranges), ASKED)
    repeated = anchors.groupBy("range").applyInArrow(repeated_anchors, ANSWER)
    suffixes = blocks.cogroup(repeated.groupBy("block")).applyInArrow(lambda t, a: ask_suffixes(t, a, ranges), ASKED)
    again = suffixes.groupBy("range").applyInArrow(repeated_windows, ANSWER)
    return blocks.cogroup(again.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    kept = without_repeated_bytes(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
