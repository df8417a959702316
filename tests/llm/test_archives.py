"""Web archives: pages written and read back, with pages that hold records themselves."""

from __future__ import annotations

import glob
import hashlib
import os
import random
from collections import Counter

import pytest

from trendlens.llm import archives

# Made-up records that stand inside pages: whole, cut short, and leading to where the real record leads.
INNER = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: {}\r\n\r\n"
         "HTTP/1.1 200 OK\r\n\r\n")


def made_pages() -> list[tuple]:
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abc é\r\n<>", k=n))
    shared, small = text(1500), text(600)
    rows = [(i, f"http://example.com/{i}", text(rng.randrange(3000))) for i in range(60)]
    rows += [(100 + i, "http://example.com/copy", shared) for i in range(15)]
    rows += [(120 + i, None, small) for i in range(4)]
    rows += [(200, "http://example.com/\r\n\r\nWARC/1.0\r\n", None), (201, "u", ""), (None, "u", "no id"), (None, "u", shared),
             (5, "again", rows[5][2]), (114, "again", shared)]
    for i in range(12):
        inner = text(200)
        rows.append((300 + i, "u", text(300) + INNER.format(19 + len(inner.encode())) + inner + "\r\n\r\n" * (i % 2)))
        rows.append((320 + i, "u", text(100) + archives.MAGIC * (i + 1) + text(900)))
        rows.append((340 + i, "u", INNER.format(rng.randrange(4000)) + text(50)))
    return rows


def expected(rows: list[tuple]) -> Counter:
    latest = {}
    for page, _, html in rows:
        if page is not None:
            latest[html or ""] = max(latest.get(html or "", page), page)
    out = Counter()
    for page, _, html in rows:
        payload = (html or "").encode()
        first = latest.get(html or "")
        again = len(payload) >= 1000 and first is not None and page != first
        out[page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response",
            first if again else None] += 1
    return out


@pytest.mark.parametrize("split_bytes", [128 << 20, 3000, 700])
def test_pages_read_back(spark, scratch_dir, split_bytes):
    """Small splits put records, and strings that look like some, on both sides of every border."""
    rows, folder = made_pages(), os.path.join(scratch_dir, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages.coalesce(2), folder)
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, (split_bytes, 0)):
            spark.conf.set(name, value)
        found = archives.read_archives(spark, folder).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert Counter(map(tuple, found)) == expected(rows)


def test_records_stand_where_the_index_says(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    rows = [(i, f"http://example.com/{i}", f"page {i} é") for i in range(9)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    for r in archives.read_archives(spark, folder).collect():
        with open(r["file"].removeprefix("file:").replace("///", "/"), "rb") as f:
            f.seek(r["at"])
            assert f.read(r["length"]).endswith(f"\r\n\r\npage {r['page_id']} é".encode())
            assert f.read(4) == b"\r\n\r\n"
        assert r["url"] == f"http://example.com/{r['page_id']}"
    assert all(open(f, "rb").read(10) in (b"", b"WARC/1.0\r\n") for f in glob.glob(f"{folder}/part-*"))


def test_no_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.read_archives(spark, folder).count() == 0
