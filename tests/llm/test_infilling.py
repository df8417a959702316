"""Fill-in-the-middle texts against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlens.llm import infilling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    digits = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    if text == "" or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        form, out = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, out = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    pieces = ["word", "é😀", " ", "\n", "\t ", "x,y", "　", "<P", "a>"]
    made = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))) for i in range(150)]
    return made + [(200, None), (201, ""), (202, "  \n"), (203, " a <M> b"), (None, "no id at all"), (3, made[3][1]),
                   (3, made[3][1]), (204, "z" * 5000)] + [(300 + i, "long text " * 400 + " ") for i in range(12)]


@pytest.mark.parametrize("units", [infilling.PIECE_UNITS, 3])
def test_texts_are_rearranged_and_restored(spark, rows, units, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_UNITS", units)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("x")).withColumn("n", F.lit(1))
    found = infilling.read_back(infilling.rearrange(docs)).collect()
    want = Counter(expected(*r) for r in rows)
    assert Counter(map(tuple, found)) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}


def test_pieces_follow_each_other(spark, rows, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_UNITS", 5)
    out = {}
    for r in infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        out.setdefault((r["document"], r["doc_id"]), []).append(r["text"])
    assert Counter((doc_id, sha("".join(parts))) for (_, doc_id), parts in out.items()) == Counter(
        (r[0], expected(*r)[5]) for r in rows)


def test_no_documents(spark):
    assert infilling.read_back(infilling.rearrange(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
