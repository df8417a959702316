"""Benchmark passages in documents, by latent semantic retrieval and a check of the word order.

1. Documents are read as short passages.  One pass over all of them counts how
   often every benchmark term occurs and sums a randomised sketch of the matrix
   of passages and terms: every passage is added, with a random sign, to one of
   a few columns.  The range of the sketch, weighted by inverse frequency, is
   that of the leading singular vectors of the TF-IDF matrix.
2. Items are cut into passages of the same length.  A second pass places every
   passage that shares terms with one of an item in that space and compares the
   two by cosine.
3. For the candidates the longest common subsequence with the whole item
   decides: most of an item's words in order are a copy; about half of them are
   a paraphrase if the item's end, which holds its answer, is there too.

Words are compared without case and punctuation.  Terms that many items share
say nothing about one of them and are left out of the space, not of the check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import MARKS, lower, map_batches, read_columns, text_bytes, word_hashes, words_of

#: Words in half a passage; passages overlap by half.
HALF = 20
#: Dimensions of the latent space.
RANK = 128
#: Passages of items compared in one go; a larger benchmark takes several.
PASSAGES = 4000
#: Least cosine of a candidate, and the fewest terms that it shares with a passage of the item.
COSINE, TERMS = 0.5, 3
#: The share of the terms of an item's passage that a candidate holds at least.
TERM_SHARE = 0.3
#: Share of an item's words, in order, that makes a copy; and a paraphrase, if as much of its end is there.
COPY, PARAPHRASE = 0.7, 0.5
#: The last part of an item that counts as its answer.
ANSWER = 0.25
FOUND = "doc_id long, item_id long, word long, cosine double, shared double"


@dataclass
class Benchmark:
    """Items as word hashes, which of those are terms, all terms, and the latent vectors of terms and passages.

    ``item`` has the item of each passage.  ``held`` has a row for each passage
    and term in it, by passage: the passage, the term and how often it is there.
    """

    ids: list[int]
    words: list[np.ndarray]
    telling: list[np.ndarray]
    terms: np.ndarray
    item: np.ndarray
    held: np.ndarray
    vectors: np.ndarray | None = None
    passages: np.ndarray | None = None


def hashed_words(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, and the first of each text (n + 1 values)."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, first = words_of(data, offsets, MARKS)
    return word_hashes(data, starts, ends), first


def read_benchmark(rows: list) -> Benchmark:
    hashes, first = hashed_words(pa.array([r["text"] for r in rows], pa.string()))
    words = [hashes[a:b] for a, b in zip(first, first[1:])]
    own = [i for i, w in enumerate(words) if len(w)]
    ids, words = [rows[i]["item_id"] for i in own], [words[i] for i in own]
    terms, items = np.unique(np.concatenate([np.unique(w) for w in words] or [hashes]), return_counts=True)
    rare = terms[items <= 3 + len(words) // 50]
    # An item of common words alone keeps all of them.
    terms = np.union1d(rare, np.concatenate([rare, *(w for w in words if np.isin(w, rare).sum() < TERMS)]))
    cut = [(i, w[a:a + 2 * HALF]) for i, w in enumerate(words) for a in range(0, max(1, len(w) - HALF), HALF)]
    held = [np.zeros((0, 3), np.int64)]
    for k, (_, w) in enumerate(cut):
        term, count = np.unique(find_terms(w, terms)[1], return_counts=True)
        held.append(np.stack([np.full(len(term), k), term, count], axis=1))
    return Benchmark(ids, words, [np.isin(w, terms) for w in words], terms, np.array([i for i, _ in cut], np.int64),
                     np.concatenate(held))


def find_terms(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and which terms they are."""
    # A table of the top bits settles most words without a search.
    seen = np.zeros(1 << 16, bool)
    seen[terms >> np.uint64(48)] = True
    at = np.flatnonzero(seen[hashes >> np.uint64(48)])
    term = np.searchsorted(terms, hashes[at])
    hit = terms[np.minimum(term, len(terms) - 1)] == hashes[at]
    return at[hit], term[hit]


def halves(first: np.ndarray) -> np.ndarray:
    """The first half passage of each text (n + 1 values)."""
    return np.concatenate([[0], np.cumsum(-(-np.diff(first) // HALF))])


def half_of(at: np.ndarray, first: np.ndarray, half_first: np.ndarray) -> np.ndarray:
    """The half passage of each word."""
    text = np.searchsorted(first, at, "right") - 1
    return half_first[text] + (at - first[text]) // HALF


def group_sums(values: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """Sums of the rows of each group."""
    out = np.zeros((count, values.shape[1]), np.float32)
    if len(group):
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(group[order]) > 0])
        out[group[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return out


def sketch_terms(docs: DataFrame, terms: np.ndarray, rank: int) -> np.ndarray:
    """For each term how often it occurs in all documents, and its row of the sketch.

    Every task sums its own passages; the sums are added by slices of terms.
    """
    cut = 256

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), rank + 1))
        for batch in batches:
            hashes, first = hashed_words(batch.column(0))
            half_first = halves(first)
            at, term = find_terms(hashes, terms)
            # The passage's own words decide its column and sign, wherever it is read.
            begin = first[:-1].repeat(np.diff(half_first)) + HALF * (
                np.arange(half_first[-1]) - half_first[:-1].repeat(np.diff(half_first)))
            draw = hashes[begin][half_of(at, first, half_first)]
            place = term * (rank + 1) + 1 + (draw >> np.uint64(1)).astype(np.int64) % rank
            sign = np.where(draw & np.uint64(1), 1.0, -1.0)
            total += np.bincount(place, sign, total.size).reshape(total.shape)
            total[:, 0] += np.bincount(term, minlength=len(terms))
        slices = [total[a:a + cut].tobytes() for a in range(0, len(terms), cut)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()), pa.array(slices)], names=["slice", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.float64) for s in table["sums"])
        return pa.table({"slice": table["slice"][:1], "sums": pa.array([total.tobytes()])})

    schema = "slice long, sums binary"
    found = docs.select("text").mapInArrow(sums, schema).groupBy("slice").applyInArrow(add, schema).collect()
    found.sort(key=lambda r: r["slice"])
    total = [np.frombuffer(r["sums"], np.float64) for r in found] or [np.zeros(len(terms) * (rank + 1))]
    return np.concatenate(total).reshape(-1, rank + 1)


def place_terms(docs: DataFrame, bench: Benchmark) -> None:
    """The latent vectors of terms and of the items' passages, from all documents and the benchmark."""
    rank = min(RANK, len(bench.terms))
    sums = sketch_terms(docs, bench.terms, rank)
    idf = np.log((sums[:, 0].sum() + 1) / (sums[:, 0] + 1)) + 1
    # The items' own passages weigh as much as the corpus, so that the space has room for their rare terms.
    passage, term, count = bench.held.T
    draw = np.random.default_rng(0).standard_normal((len(bench.item), rank))
    own = group_sums(count[:, None] * draw[passage], term, len(bench.terms))
    sketch = sums[:, 1:] / max(np.linalg.norm(sums[:, 1:]), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    basis, _ = np.linalg.qr(idf[:, None] * sketch)
    bench.vectors = (idf[:, None] * basis).astype(np.float32)
    passages = group_sums(count[:, None] * bench.vectors[term], passage, len(bench.item))
    bench.passages = passages / np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which of the item's words belong to a longest common subsequence with the text.

    One bit for each word of the item: the rows of the usual table are sums of
    whole numbers, and a cleared bit marks where the subsequence grows.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = places.get(word)
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & full
    return np.array([not row >> i & 1 for i in range(len(item))])


def is_leak(held: np.ndarray, telling: np.ndarray) -> bool:
    """Whether the words of an item found in order make a copy, or a paraphrase with its telling words and its end."""
    if held.mean() >= COPY:
        return True
    end = held[-max(1, round(len(held) * ANSWER)):]
    return min(held.mean(), end.mean(), held[telling].mean() if telling.any() else 0) >= PARAPHRASE


def search(docs: DataFrame, bench: Benchmark) -> DataFrame:
    """One row for each document and item found in it, at its best passage."""
    by_term = bench.held[np.argsort(bench.held[:, 1], kind="stable")]
    owners, owner_first = by_term[:, 0], np.searchsorted(by_term[:, 1], np.arange(len(bench.terms) + 1))
    count = len(bench.item)
    own_terms = np.bincount(owners, minlength=count)
    enough = np.maximum(np.minimum(TERMS, own_terms), np.ceil(TERM_SHARE * own_terms))

    def step(table: pa.Table) -> pa.Table:
        hashes, first = hashed_words(table["text"])
        half_first = halves(first)
        at, term = find_terms(hashes, bench.terms)
        half = half_of(at, first, half_first)
        # How many terms each passage, a half and the next one, shares with each passage of an item.
        per = owner_first[term + 1] - owner_first[term]
        part = owners[np.repeat(owner_first[term], per) + np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)]
        pair = np.repeat(half, per) * count + part
        begins = np.zeros(half_first[-1] + 1, bool)
        begins[half_first[:-1]] = True
        before = pair[~np.repeat(begins[half], per)] - count
        pair, shared = np.unique(np.concatenate([pair, before]), return_counts=True)
        pair = pair[shared >= enough[pair % count]]
        passage, part = pair // count, pair % count
        # Latent vectors of the halves of those passages only.
        used = np.zeros(half_first[-1] + 2, bool)
        used[passage] = used[passage + 1] = True
        place = np.cumsum(used) - 1
        own = used[half]
        sums = group_sums(bench.vectors[term[own]], place[half[own]], int(used.sum()))
        vectors = sums[place[passage]] + np.where(begins[passage + 1, None], 0, sums[place[passage + 1]])
        cosine = (vectors * bench.passages[part]).sum(axis=1) / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        best: dict[tuple[int, int], float] = {}
        for k in np.flatnonzero(cosine >= COSINE):
            pair_of = int(passage[k]), int(bench.item[part[k]])
            best[pair_of] = max(best.get(pair_of, 0.0), float(cosine[k]))
        found: dict[tuple[int, int], tuple] = {}
        for (at_half, i), near in best.items():
            text = int(np.searchsorted(half_first, at_half, "right")) - 1
            begin = int(first[text] + (at_half - half_first[text]) * HALF)
            words = bench.words[i]
            low = max(int(first[text]), begin - len(words))
            held = common_subsequence(words, hashes[low:min(int(first[text + 1]), begin + 2 * HALF + len(words))])
            if is_leak(held, bench.telling[i]):
                row = (float(held.mean()), near, begin - int(first[text]))
                found[text, i] = max(found.get((text, i), row), row)
        ids = table["doc_id"].to_pylist()
        return pa.table({"doc_id": pa.array([ids[t] for t, _ in found], pa.int64()),
                         "item_id": pa.array([bench.ids[i] for _, i in found], pa.int64()),
                         "word": pa.array([r[2] for r in found.values()], pa.int64()),
                         "cosine": pa.array([r[1] for r in found.values()], pa.float64()),
                         "shared": pa.array([r[0] for r in found.values()], pa.float64())})

    return map_batches(docs.select("doc_id", "text"), step, FOUND)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, the passage's first word, cosine, and share of words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Null and
    empty texts hold and match nothing.  The benchmark is the query set: it is
    searched for in blocks of items with about ``PASSAGES`` passages, so no task holds more.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    texts = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    words = F.size(F.split("text", r"[\x00-\x7F&&[^A-Za-z0-9]]+"))
    passages = texts.agg(F.sum(F.greatest(F.lit(1), F.ceil(words / HALF) - 1))).first()[0] or 0
    blocks = max(1, -(-passages // PASSAGES))
    for block in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        bench = read_benchmark(own.orderBy("item_id", "text").collect())
        if len(bench.terms):
            place_terms(docs, bench)
            found = found.union(search(docs, bench))
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return leaks(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                 read_columns(spark, data_dir, "benchmark", "item_id", "text"))
