"""Main text of web pages, chosen block by block with a recurrent network.

A page becomes its sequence of leaf blocks: the text between block-level tags,
each with the tags, classes and ids around it.  A bidirectional LSTM in numpy
reads the whole sequence (hashed path and word vectors) and classifies every
block as main text or not, so a block is judged in the light of all others.

The network is trained here on a bounded sample of pages that mark their
article, and on made-up layouts: the same blocks wrapped in other common
elements and class names, so that a page needs no article element.
"""

from __future__ import annotations

import html
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import map_batches, read_columns, sample, text_bytes, word_hashes, words_of

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|textarea|select|svg|iframe|object|title|button"
#: What stands in a tag after its name.  A quote opens a value only right after an equals sign.
INSIDE = r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})(?![^\s/>]){INSIDE}>.*?(?:</\1\s*+>|\Z)"
                 rf"|<(/?)([a-zA-Z][^\s/>]*+)({INSIDE})>|<[!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block inside the same parent closes.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
CHARSPACE = re.compile(r"\s+")

#: Names of elements, classes and ids around main text, and around the rest of a page.
MAIN_NAMES = "article main content post story entry article-body post-content entry-content body-text text".split()
OTHER_NAMES = ("nav header footer aside form menu navbar breadcrumb sidebar widget related share social ad ads advert "
               "advertisement sponsored promo banner notice cookie consent alert newsletter subscribe login search "
               "comment comments replies disqus pagination copyright legal").split()

PATH_BUCKETS, WORD_BUCKETS = 1024, 1024
PATH_SIZE, WORD_SIZE, HIDDEN = 12, 6, 12
INPUT = PATH_SIZE + WORD_SIZE + 3
#: Bounds of the training sample.
SAMPLE_PAGES = 300
SAMPLE_CHARS = 20_000
STEPS = 700


def blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text and path of every leaf block: white space joined, character references decoded."""
    out: list[tuple[str, tuple[str, ...]]] = []
    stack: list[tuple[str, list[str]]] = []
    held: list[str] = []

    def close() -> None:
        text = CHARSPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            out.append((text, tuple(name for _, names in stack for name in names)))

    at = 0
    for m in TAG.finditer(page):
        held.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                held.append(" ")
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] in OPEN_ENDED:
                stack.pop()
            marks = [w for x in NAMES.findall(m[4]) for w in re.split(r"[\s_]+", "".join(x).lower()) if w]
            stack.append((name, [name, *marks]))
    held.append(page[at:])
    close()
    return out


def inputs(pages: list[list[tuple[str, tuple[str, ...]]]]) -> tuple[np.ndarray, ...]:
    """Path buckets, word buckets and measures of all blocks: flat values with the first of each block."""
    flat = [b for page in pages for b in page]
    path = [[zlib.crc32(name.encode()) % PATH_BUCKETS for name in names] or [0] for _, names in flat]
    data, offsets = text_bytes(pa.array([text for text, _ in flat], pa.string()))
    starts, ends, first = words_of(data, offsets)
    words = (word_hashes(data, starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    lengths = np.diff(offsets)
    count = np.diff(first)
    measures = np.stack([np.log1p(lengths) / 5, np.log1p(count) / 4, np.minimum(1, lengths / 500)], axis=1)
    return (np.array([x for p in path for x in p], np.int64), np.cumsum([0] + [len(p) for p in path]), words, first,
            measures.astype(np.float32))


def means(table: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of the table's rows for every block; a block without values gets zeros."""
    out = np.zeros((len(first) - 1, table.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(table[values], first[full], axis=0) / np.diff(first)[full, None]
    return out


def new_network() -> dict[str, np.ndarray]:
    random = np.random.default_rng(0)
    shape = {"path": (PATH_BUCKETS, PATH_SIZE), "words": (WORD_BUCKETS, WORD_SIZE), "out": (2 * HIDDEN + 1, 1)}
    for way in ("ahead", "back"):
        shape[way] = (INPUT + HIDDEN + 1, 4 * HIDDEN)
    return {k: (random.standard_normal(s) * 0.2).astype(np.float32) for k, s in shape.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def lstm(weights: np.ndarray, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM over (page, block, input); ``keep`` gathers what its gradient needs."""
    hidden = cell = np.zeros((len(x), HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(x.shape[1]):
        joined = np.concatenate([x[:, t], hidden, np.ones((len(x), 1), np.float32)], axis=1)
        gates = joined @ weights
        i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = cell, f * cell + i * new
        shown = np.tanh(cell)
        hidden = o * shown
        out[:, t] = hidden
        if keep is not None:
            keep.append((joined, i, f, o, new, before, shown))
    return out


def lstm_gradient(weights: np.ndarray, kept: list, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and the inputs, given that of the hidden states."""
    change = np.zeros_like(weights)
    inputs_change = np.empty((*out.shape[:2], INPUT), np.float32)
    hidden = cell = np.zeros((len(out), HIDDEN), np.float32)
    for t in range(len(kept) - 1, -1, -1):
        joined, i, f, o, new, before, shown = kept[t]
        hidden = hidden + out[:, t]
        cell = cell + hidden * o * (1 - shown ** 2)
        gates = np.concatenate([cell * new * i * (1 - i), cell * before * f * (1 - f), hidden * shown * o * (1 - o),
                                cell * i * (1 - new ** 2)], axis=1)
        change += joined.T @ gates
        back = gates @ weights.T
        inputs_change[:, t], hidden = back[:, :INPUT], back[:, INPUT:INPUT + HIDDEN]
        cell = cell * f
    return change, inputs_change


def layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pages padded to one length: the block at each place, that of the reversed page, and which are used."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.max())
    used = place < lengths[:, None]
    return (np.where(used, first[:, None] + place, 0),
            np.where(used, (first + lengths - 1)[:, None] - place, 0), used)


def classify(net: dict[str, np.ndarray], pages: list[list[tuple[str, tuple[str, ...]]]]) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""
    found = [np.zeros(len(p), bool) for p in pages]
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for at in range(0, len(order), 256):
        own = order[at:at + 256]
        path, path_first, words, word_first, measures = inputs([pages[i] for i in own])
        x = np.concatenate([means(net["path"], path, path_first), means(net["words"], words, word_first), measures], axis=1)
        lengths = np.array([len(pages[i]) for i in own])
        ahead, back, used = layout(lengths)
        states = np.empty((len(x), 2 * HIDDEN), np.float32)
        states[ahead[used], :HIDDEN] = lstm(net["ahead"], x[ahead])[used]
        states[back[used], HIDDEN:] = lstm(net["back"], x[back])[used]
        main = (states @ net["out"][:-1] + net["out"][-1])[:, 0] > 0
        for i, part in zip(own, np.split(main, np.cumsum(lengths)[:-1])):
            found[i] = part
    return found


def is_other(path: tuple[str, ...]) -> bool:
    return any(name in OTHER_NAMES for name in path)


def training_pages(pages: list[str]) -> tuple[list, list[np.ndarray]]:
    """Blocks and labels of pages that mark their article, and of made-up layouts of the same blocks."""
    random = np.random.default_rng(1)
    pick = lambda names: names[random.integers(len(names))]
    out, labels = [], []
    spare = [[(f"{a} {b}", ("p",)) for a in ("Home", "About us") for b in ("contact", "news")]]
    for page in map(blocks, pages):
        truth = np.array([("article" in path or "main" in path) and not is_other(path) for _, path in page], bool)
        if truth.any():
            out.append(page)
            labels.append(truth)
        main = [b for b, t in zip(page, truth) if t] or spare[-1]
        spare.append([b for b, t in zip(page, truth) if not t] or spare[-1])
        made, made_truth = [], []
        wrap = ("html", "body", *(["div"] * random.integers(3)))
        frame = [False] * random.integers(1, 4) + [True] + [False] * random.integers(0, 4)
        for is_main in frame:
            around = (*wrap, *(["div"] if random.random() < 0.5 else []), pick(MAIN_NAMES if is_main else OTHER_NAMES))
            if not is_main and random.random() < 0.3:  # a sidebar or comments inside the article element
                around = (*wrap, pick(MAIN_NAMES), *around[len(wrap):])
            source = main if is_main or random.random() < 0.4 else spare[random.integers(len(spare))]
            for text, path in source[:12 if is_main else random.integers(1, 5)]:
                leaf = path[-1] if path and path[-1] not in MAIN_NAMES + OTHER_NAMES else "p"
                made.append((text, (*around, leaf)))
                made_truth.append(is_main)
        out.append(made)
        labels.append(np.array(made_truth, bool))
    return out, labels


def train(pages: list[str]) -> dict[str, np.ndarray]:
    """Fit the network by gradient descent (Adam) on batches of pages."""
    net = new_network()
    examples, labels = training_pages(pages or ["<article><p>An example of text.</p></article>"])
    random = np.random.default_rng(2)
    first_moment, second_moment = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        own = random.choice(len(examples), min(24, len(examples)), replace=False)
        path, path_first, words, word_first, measures = inputs([examples[i] for i in own])
        truth = np.concatenate([labels[i] for i in own])
        x = np.concatenate([means(net["path"], path, path_first), means(net["words"], words, word_first), measures], axis=1)
        ahead, back, used = layout(np.array([len(examples[i]) for i in own]))
        states, kept = np.ones((len(x), 2 * HIDDEN + 1), np.float32), {"ahead": [], "back": []}
        states[ahead[used], :HIDDEN] = lstm(net["ahead"], x[ahead], kept["ahead"])[used]
        states[back[used], HIDDEN:-1] = lstm(net["back"], x[back], kept["back"])[used]
        wrong = (sigmoid(states @ net["out"])[:, 0] - truth)[:, None] / len(truth)
        change = {"out": states.T @ wrong}
        through = wrong @ net["out"][:-1].T
        x_change = np.zeros_like(x)
        for way, places, part in (("ahead", ahead, through[:, :HIDDEN]), ("back", back, through[:, HIDDEN:])):
            change[way], inner = lstm_gradient(net[way], kept[way], part[places] * used[:, :, None])
            x_change[places[used]] += inner[used]
        for name, values, first, part in (("path", path, path_first, x_change[:, :PATH_SIZE]),
                                          ("words", words, word_first, x_change[:, PATH_SIZE:PATH_SIZE + WORD_SIZE])):
            change[name] = np.zeros_like(net[name])
            count = np.diff(first)
            np.add.at(change[name], values, np.repeat(part / np.maximum(count, 1)[:, None], count, axis=0))
        net["words"] *= 0.98  # words decide only where the path leaves it open
        for k, g in change.items():
            first_moment[k] += 0.1 * (g - first_moment[k])
            second_moment[k] += 0.01 * (g ** 2 - second_moment[k])
            rate = 0.02 * (1 - step / (STEPS + 1))
            net[k] -= (rate * first_moment[k] / (1 - 0.9 ** step)
                       / (np.sqrt(second_moment[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, sample_chars: int = SAMPLE_CHARS) -> dict[str, np.ndarray]:
    """Train on the pages with the smallest hashes, at most ``sample_pages`` of up to ``sample_chars`` characters."""
    short = pages.filter(F.char_length("html") <= sample_chars).select("html")
    rows = sorted(sample(short, F.col("html"), sample_pages).collect())
    return train([r["html"] for r in rows])


def extract(pages: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """``pages`` with column text: the main blocks of html, joined by an empty line.

    A null or empty page, and one without main text, has an empty text.
    """
    def step(table: pa.Table) -> pa.Table:
        parsed = [blocks(page or "") for page in table["html"].to_pylist()]
        texts = ["\n\n".join(text for (text, _), main in zip(page, chosen) if main)
                 for page, chosen in zip(parsed, classify(net, parsed))]
        return table.append_column("text", pa.array(texts, pa.string()))

    bare = pages.drop("text")
    return map_batches(bare, step, bare.select("*", F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    return extract(pages, fit(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
