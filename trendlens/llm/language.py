"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language: its features are hashed character
n-grams (those that touch the word's edges are its affixes) and the whole
lower-case word (the learned lexicon), and learned transitions tie neighbouring
words together, so a passage in another language is found inside a text.
Forward-backward gives each word's posterior; a text's language is the one
with the largest expected share of its letter words.

Words are labelled in chains of up to ``CHAIN`` words, all chains of a batch at
once, so a very long text costs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import lower, map_batches, read_columns, text_bytes, word_hashes, words_of

#: Words labelled together.
CHAIN = 48
#: Hashed feature weights for n-grams of each order, and for whole words.
BUCKETS = 1 << 15
ORDERS = (2, 3, 4)
#: Bounds of the sample that the model is fitted on: distinct texts of each language, and characters of each text.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 3000
PASSES = 12
#: Words scored together in fitting; and chains labelled together, times the pairs of languages.
BATCH = 1 << 16
UNKNOWN = "und"


@dataclass
class Model:
    """Languages, feature weights (order, bucket, language), start and transition scores."""

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features, one row per order, and the word of each; words include one byte on each side."""
    # Words without their spaces, each between two zero bytes.
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    word = np.repeat(np.arange(len(starts)), lengths + 1)
    padded = np.zeros(first[-1] + max(ORDERS), np.uint32)
    at = np.arange(first[-1]) - first[:-1][word]
    inner = at > 0
    padded[:first[-1]][inner] = data[(starts[word] + at - 1)[inner]]
    out = np.empty((len(ORDERS) + 1, first[-1]), np.uint16)
    gram = padded[:first[-1]].copy()
    for k in range(1, max(ORDERS)):
        gram = gram * np.uint32(0x01000193) + padded[k:k + first[-1]]
        if k + 1 in ORDERS:
            out[ORDERS.index(k + 1)] = (gram * np.uint32(0x9E3779B1)) >> np.uint32(17)
    out[-1] = 0
    lexicon = word_hashes(data, starts, ends) % np.uint64(BUCKETS)
    out[-1, first[:-1]] = lexicon
    return out, first


def scores(weights: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Emission score of every word and language."""
    sums = weights[0][grams[0]]
    for k in range(1, len(ORDERS)):
        sums += weights[k][grams[k]]
    by_word = np.add.reduceat(sums, first[:-1], axis=0) if len(first) > 1 else np.zeros((0, weights.shape[2]))
    return by_word + weights[-1][grams[-1, first[:-1]]]


def forward_backward(emit: np.ndarray, used: np.ndarray, start: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of every word (chain, word, language), and the expected moves over all chains.

    ``used`` marks the words of each chain; they come first in it.
    """
    n, steps, k = emit.shape
    weight = np.exp(emit - emit.max(axis=2, keepdims=True))
    move = np.exp(moves)
    forward = np.empty_like(weight)
    now = np.exp(start) * weight[:, 0]
    forward[:, 0] = now / now.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (forward[:, t - 1] @ move) * weight[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    backward = np.ones((n, k), weight.dtype)
    posterior = np.empty_like(weight)
    expected = np.zeros((k, k))
    for t in range(steps - 1, -1, -1):
        both = forward[:, t] * backward
        posterior[:, t] = both / both.sum(axis=1, keepdims=True)
        if t:
            ahead = backward * weight[:, t]
            pair = forward[:, t - 1][:, :, None] * move * ahead[:, None, :]
            if len(expected):
                total = pair.sum(axis=(1, 2), keepdims=True)
                expected += (pair / total * used[:, t][:, None, None]).sum(axis=0)
            backward = np.where(used[:, t][:, None], ahead @ move.T, 1)
            backward /= backward.sum(axis=1, keepdims=True)
    return posterior, expected


def label(emit: np.ndarray, used: np.ndarray, start: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The posteriors alone, without the expected moves."""
    steps = emit.shape[1]
    weight = np.exp(emit - emit.max(axis=2, keepdims=True))
    move = np.exp(moves).astype(weight.dtype)
    forward = np.empty_like(weight)
    now = np.exp(start).astype(weight.dtype) * weight[:, 0]
    for t in range(steps):
        if t:
            now = (now @ move) * weight[:, t]
        now /= now.sum(axis=1, keepdims=True)
        forward[:, t] = now
    back = np.ones_like(now)
    for t in range(steps - 1, 0, -1):
        forward[:, t] *= back
        back = np.where(used[:, t][:, None], (back * weight[:, t]) @ move.T, 1)
        back /= back.sum(axis=1, keepdims=True)
    forward[:, 0] *= back
    return forward / forward.sum(axis=2, keepdims=True)


def chains(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every chain (chain, CHAIN), which of them are used, and the row of each chain."""
    counts = np.diff(first_word)
    per_row = -(-counts // CHAIN)
    row = np.repeat(np.arange(len(counts)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    begin = first_word[row] + nth * CHAIN
    words = begin[:, None] + np.arange(CHAIN)
    used = words < first_word[row + 1][:, None]
    return np.where(used, words, begin[:, None]), used, row


def fit(texts: list[str], labels: list[str]) -> Model:
    """Fit the field on texts of known language by gradient ascent on the likelihood.

    So that moves between languages are learned too, chains of different
    texts are cut in two and half of them are joined with another text's.
    """
    languages = sorted(set(labels))
    k = len(languages)
    weights = np.zeros((len(ORDERS) + 1, BUCKETS, k), np.float32)
    start, moves = np.zeros(k), np.zeros((k, k))
    if k < 2:
        return Model(languages, weights, start, moves)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends, first_word = words_of(data, offsets)
    grams, first = features(lower(data), starts, ends)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(first_word))
    words, used, _ = chains(first_word)
    words, used = words[used.all(axis=1)], used[used.all(axis=1)]
    if not len(words):  # only very short texts
        words, used, _ = chains(first_word)
    random = np.random.default_rng(0)
    mixed = random.permutation(len(words))[:len(words) // 2]
    words[mixed, CHAIN // 2:] = words[np.roll(mixed, 1), CHAIN // 2:]
    used[mixed, CHAIN // 2:] = used[np.roll(mixed, 1), CHAIN // 2:]
    y = truth[words]
    seen = np.zeros((k, k))
    pairs = used[:, 1:] & used[:, :-1]
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    size = len(first) - 1
    word_of = np.repeat(np.arange(size), np.diff(first))
    squares = np.full(weights.shape, 1e-6, np.float32)
    batch = max(1, BATCH // k ** 2)
    parts = [(a, min(a + BATCH, size)) for a in range(0, size, BATCH)]
    for _ in range(PASSES):
        by_word = np.concatenate([scores(weights, grams[:, first[a]:first[b]], first[a:b + 1] - first[a]) for a, b in parts])
        wrong, expected, begun = np.zeros((size, k)), np.zeros((k, k)), np.zeros(k)
        for a in range(0, len(words), batch):
            own, real = words[a:a + batch], used[a:a + batch]
            posterior, moved = forward_backward(by_word[own], real, start, moves)
            expected += moved
            begun += posterior[:, 0].sum(axis=0)
            wrong[own[real]] = np.eye(k)[y[a:a + batch][real]] - posterior[real]  # every word is in one chain
        for o in range(len(ORDERS) + 1):
            for j in range(k):
                if o < len(ORDERS):
                    step = np.bincount(grams[o], wrong[word_of, j], BUCKETS)
                else:
                    step = np.bincount(grams[o, first[:-1]], wrong[:, j], BUCKETS)
                squares[o, :, j] += step ** 2
                weights[o, :, j] += 0.3 * step / np.sqrt(squares[o, :, j])
        moves += (seen - expected) / max(1, seen.sum() / k)
        start += (np.bincount(y[:, 0], minlength=k) - begun) / len(words)
    return Model(languages, weights, start, moves)


def smallest_hashes(hashed: DataFrame, size: int) -> DataFrame:
    """For each lang the last of its ``size`` smallest distinct hashes; every task sends no more than those."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, np.ndarray] = {}
        for batch in batches:
            names, hashes = batch.column(0).dictionary_encode(), np.asarray(batch.column(1))
            codes = np.asarray(names.indices)
            for code, lang in enumerate(names.dictionary.to_pylist()):
                least[lang] = np.unique(np.append(least.get(lang, hashes[:0]), hashes[codes == code]))[:size]
        yield pa.RecordBatch.from_arrays([pa.array(list(least), pa.string()),
                                          pa.array([h.tobytes() for h in least.values()], pa.binary())], names=["lang", "hashes"])

    def merge(table: pa.Table) -> pa.Table:
        hashes = np.unique(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.int64))[:size]
        return pa.table({"lang": table["lang"][:1], "last": pa.array(hashes[-1:])})

    return hashed.select("lang", "hash").mapInArrow(own, "lang string, hashes binary").groupBy("lang").applyInArrow(
        merge, "lang string, last long")


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Fit on a bounded sample: the first ``sample_chars`` characters of ``sample_docs`` distinct texts of each language.

    ``labelled`` has text and lang.  A language with fewer texts gives all of
    them, so every language is learned, however rare it is.  The sample is the
    texts with the smallest hashes, which is the same for any order of the rows.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    last = known.sparkSession.createDataFrame(smallest_hashes(known, sample_docs).collect(), "lang string, last long")
    rows = (known.join(F.broadcast(last), "lang").filter("hash <= last").groupBy("lang", "hash")
            .agg(F.min(F.substring("text", 1, sample_chars)).alias("text")).select("text", "lang").collect())
    rows.sort()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` with its predicted language and score.

    Adds lang_pred, ``und`` where text is null or has no letter, and score,
    the expected share of the letter words in that language (0 for ``und``).
    Only the column text is looked at.
    """
    languages, weights, start, moves = model.languages, model.weights, model.start, model.moves

    def step(table: pa.Table) -> pa.Table:
        text = table["text"]
        letters = np.asarray(pc.match_substring_regex(text, r"\pL").fill_null(False))
        share = np.zeros((table.num_rows, max(1, len(languages))))
        data, offsets = text_bytes(text)
        starts, ends, first_word = words_of(data, offsets)
        if len(starts) and languages:
            data = lower(data)
            grams, first = features(data, starts, ends)
            words, used, row = chains(first_word)
            posterior = label(scores(weights, grams, first)[words], used, start, moves)
            # Bytes from "a" on are letters or parts of non-ASCII characters.
            lettered = np.maximum.reduceat(np.append(data, 0), starts) >= 97
            counted = posterior * (used & lettered[words])[:, :, None]
            for j in range(len(languages)):
                share[:, j] = np.bincount(row, counted[:, :, j].sum(axis=1), table.num_rows)
        best = share.argmax(axis=1)
        total = share.sum(axis=1)
        score = np.where(letters & (total > 0), share.max(axis=1) / np.maximum(total, 1e-9), 0)
        known = letters & bool(languages)
        names = [languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
        return (table.append_column("lang_pred", pa.array(names, pa.string()))
                .append_column("score", pa.array(np.clip(score, 0, 1))))

    bare = texts.drop("lang_pred", "score")
    schema = bare.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return map_batches(bare, step, schema)


def held_out() -> Column:
    """The quarter of the documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document, with a mark on those held out from learning."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
