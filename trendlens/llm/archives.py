"""Web archives (WARC 1.0): pages are written as records, and archives of any size are read in parallel.

Writing.  Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with
the largest id is stored as a response; the others become revisits that refer to
it.  A record ends with two empty lines, so Spark's text writer with that
separator writes valid archives to any file system.

Reading.  A task that starts inside an archive cannot know whether the string
that opens a record stands there for a record or inside a page.  So:

1. Tasks read the archives in splits, cut at every such string.  Every cut is a
   candidate, and its header says where the record after it would have to start.
   Candidates that lead to each other inside a split form a run with one exit.
2. Exits that hit a candidate of another split link the runs.  Pointer jumping
   from the start of each file finds the reachable runs in a number of rounds that
   grows with the logarithm of the splits of a file.
3. Only candidates on a reachable run are records; all others lay inside a page.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.common import read_columns, stored
from trendlens.session import new_work_dir

#: Opens a record; the empty lines that end one.
MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Least size of a payload that is stored only once.
REVISIT_BYTES = 1000
PAGE_URN = "urn:page:"

CANDIDATES = ("file string, split long, size long, at long, run long, leads long, body long, length long, page_id long,"
              " record_type string, refers_to long, url string, payload_bytes long, payload_digest string")
FIELDS = ["file", "split", "size", "at", "run", "leads", "body", "length", "page_id", "record_type", "refers_to", "url",
          "payload_bytes", "payload_digest"]


# ---------------------------------------------------------------- writing

def line(name: str, value: Column | str) -> Column:
    """One header line; null where the value is null, which ``concat_ws`` leaves out."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def with_first_copy(pages: DataFrame) -> DataFrame:
    """page_id, url, html (null is empty), its digest, and refers_to for pages whose payload another page stores.

    Rows that share the largest page_id of a payload all store it.  One row for
    each repeated payload is written before it meets the pages: Spark then
    knows its size, and moves no page where that table is small.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    long = F.octet_length("html") >= REVISIT_BYTES
    copies = (pages.filter(long).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    copies = stored(copies, "copies")
    refers = F.when(~F.coalesce(F.col("page_id") == F.col("latest"), F.lit(False)), F.col("latest"))
    return pages.join(copies, "digest", "left").withColumn("refers_to", refers).drop("latest")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Control characters in a URL are escaped, so that no URL can end a header.
    A null id is left empty and a null URL out.
    """
    rows = with_first_copy(pages)
    revisit = F.col("refers_to").isNotNull()
    answer = F.concat(F.concat_ws("\r\n", F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                                  line("Content-Length", F.octet_length("html"))),
                      F.lit(END), F.when(revisit, "").otherwise(F.col("html")))
    url = F.col("url")
    for code in (*range(32), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    header = F.concat_ws(
        "\r\n",
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.when(revisit, line("WARC-Refers-To", page_urn(F.col("refers_to")))),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("answer")))
    (rows.withColumn("answer", answer).select(F.concat(F.lit(MAGIC), header, F.lit(END), "answer").alias("value"))
     .write.option("lineSep", END).text(folder))


# ---------------------------------------------------------------- reading

def headers(text: bytes) -> dict[str, str]:
    """Values of header lines by lower-case name."""
    pairs = (x.partition(":") for x in text.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def page_of(urn: str | None) -> int | None:
    found = re.fullmatch(rf"<{PAGE_URN}(-?\d+)>", urn or "")
    return int(found[1]) if found else None


class Candidate:
    """What a cut's header says, and the digest of the payload as far as it has been read."""

    def __init__(self, at: int, text: bytes):
        self.at = at
        self.run = self.leads = None
        head, end, rest = text.partition(END.encode())
        about = headers(head)
        length = about.get("content-length", "")
        self.valid = bool(end) and length.isascii() and length.isdigit() and "warc-type" in about
        if not self.valid:
            return
        self.type = about["warc-type"]
        self.page_id, self.refers_to = page_of(about.get("warc-record-id")), page_of(about.get("warc-refers-to"))
        self.url = about.get("warc-target-uri")
        self.body, self.length = at + len(head) + len(END), int(length)
        self.next = self.body + self.length + len(END) + len(MAGIC)
        answer, _, _ = rest[:self.length].partition(END.encode())
        self.skip = len(answer) + len(END)
        self.left = self.length
        self.digest, self.size = hashlib.sha1(), 0
        self.told = headers(answer).get("content-length"), about.get("warc-payload-digest", "").removeprefix("sha1:")
        self.feed(rest)

    def feed(self, data: bytes) -> None:
        """Read on in the record; the headers of the answer are not part of the payload."""
        data = data[:self.left]
        self.left -= len(data)
        payload = data[self.skip:]
        self.skip = max(0, self.skip - len(data))
        self.digest.update(payload)
        self.size += len(payload)

    def payload(self) -> tuple[int | None, str | None]:
        """Size and digest of the payload: as read, or for a revisit as its headers tell; none if cut off."""
        if self.type == "revisit":
            return int(self.told[0]) if (self.told[0] or "").isdigit() else None, self.told[1] or None
        return (None, None) if self.left else (self.size, self.digest.hexdigest())


def runs(found: list[Candidate]) -> None:
    """Give every candidate its run, named by the run's first, and the place that the run leads to."""
    known = {c.at: c for c in found}
    for first in found:
        path, c = [], first
        while c is not None and c.run is None:
            c.run = first.at
            path.append(c)
            leads = c.next
            c = known.get(leads)
        for c in path:
            c.leads = leads


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidates of every split, with places counted from the split's first cut."""
    now, at, found, unfinished = None, 0, [], []

    def close() -> pa.RecordBatch:
        runs(found)
        rows = [(*now, at, c.at, c.run, c.leads, c.body, c.length, c.page_id, c.type, c.refers_to, c.url, *c.payload())
                for c in found]
        rows.append((*now, at, *[None] * (len(FIELDS) - 3)))  # the split's size, also where it has no candidate
        return pa.RecordBatch.from_pylist([dict(zip(FIELDS, r)) for r in rows], schema=ARROW)

    for batch in batches:
        texts, files, splits = (batch.column(c).to_pylist() for c in range(3))
        for text, *split in zip(texts, files, splits):
            if split != now:
                if now is not None:
                    yield close()
                now, at, found, unfinished = split, 0, [], []
            unfinished = [c for c in unfinished if c.left]
            for c in unfinished:
                c.feed(MAGIC.encode() + text)
            c = Candidate(at, text)
            if c.valid:
                found.append(c)
                unfinished.append(c)
            at += len(text) + len(MAGIC)
    if now is not None:
        yield close()


ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                   for name, kind in (field.split() for field in CANDIDATES.split(", "))])


def cuts(spark: SparkSession, folder: str) -> DataFrame:
    """The text after every opening string, with its file and the start of its split."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"))


def split_starts(found: DataFrame) -> DataFrame:
    """Where in its file the first cut of every split lies."""
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return found.filter("at IS NULL").select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))


def reachable(candidates: DataFrame) -> DataFrame:
    """(file, split, run, since): the runs that a file's start leads to, and the first candidate that is hit in each."""
    key = ["file", "at"]
    start = F.lit(len(MAGIC)).cast("long")
    hit = candidates.select("file", F.col("leads").alias("at")).union(candidates.select("file", start)).distinct()
    doors = stored(candidates.select(*key, "split", "run", "leads").join(hit, key), "doors")
    jumps = doors.select(*key, F.col("leads").alias("to"))
    reached = doors.filter(F.col("at") == start).select(*key)
    count = reached.count()
    while True:
        # Everything reached so far leads one jump further, and every jump doubles.
        further = jumps.join(reached, key).select("file", F.col("to").alias("at")).join(doors.select(*key), key, "left_semi")
        reached = stored(reached.union(further).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            break
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("end"))
        jumps = stored(jumps.join(onward, ["file", "to"]).select(*key, F.col("end").alias("to")), "jumps")
    return doors.join(reached, key).groupBy("file", "split", "run").agg(F.min("at").alias("since"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: page_id, url, record_type, refers_to, and the payload's size and digest.

    file, at and length say where a record's content lies.  Sizes and digests
    come from the bytes read; a revisit has none of its own and tells those of
    the page that it refers to.  Strings that look like records inside a page
    are not returned.  An archive that is cut off yields the records before the
    damage, and the last one without a digest.
    """
    found = stored(cuts(spark, folder).mapInArrow(scan, CANDIDATES), "candidates")
    bases = split_starts(found)
    shifted = [(F.col(c) + F.col("base")).alias(c) for c in ("at", "run", "leads", "body")]
    others = [c for c in FIELDS if c not in ("size", "at", "run", "leads", "body")]
    candidates = stored(found.filter("at IS NOT NULL").join(bases, ["file", "split"]).select(*others, *shifted), "placed")
    runs_hit = reachable(candidates)
    records = candidates.join(runs_hit, ["file", "split", "run"]).filter("at >= since")
    open_ended = records.filter("payload_digest IS NULL").select("file", "body", "length")
    if not open_ended.isEmpty():
        records = records.join(joined_payloads(spark, folder, bases, open_ended), ["file", "body"], "left").withColumns({
            "payload_bytes": F.coalesce("payload_bytes", "joined_bytes"),
            "payload_digest": F.coalesce("payload_digest", "joined_digest")})
    return records.select("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "file",
                          F.col("body").alias("at"), "length")


def joined_payloads(spark: SparkSession, folder: str, bases: DataFrame, records: DataFrame) -> DataFrame:
    """Size and digest of payloads that hold an opening string and go on in another split.

    ``records`` has file, body and length.  Only the cuts inside these records
    are sent on.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at = None, 0
        for batch in batches:
            begin = []
            for text, *split in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if split != now:
                    now, at = split, 0
                begin.append(at)
                at += len(text) + len(MAGIC)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(begin, pa.int64())],
                                             names=["value", "file", "split", "begin"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("begin")
        body, length, begin = (table[c][0].as_py() for c in ("body", "length", "begin"))
        content = MAGIC.encode().join(table["value"].to_pylist())[body - begin:][:length]
        payload = content.partition(END.encode())[2]
        whole = len(content) == length
        return pa.table({"file": table["file"][:1], "body": [body], "joined_bytes": [len(payload) if whole else None],
                         "joined_digest": [hashlib.sha1(payload).hexdigest() if whole else None]},
                        schema=pa.schema([("file", pa.string()), ("body", pa.int64()), ("joined_bytes", pa.int64()),
                                          ("joined_digest", pa.string())]))

    placed = cuts(spark, folder).mapInArrow(place, "value binary, file string, split long, begin long")
    placed = placed.join(bases, ["file", "split"]).withColumn("begin", F.col("begin") + F.col("base"))
    inside = (F.col("begin") < F.col("body") + F.col("length")) & (
        F.col("begin") + F.octet_length("value") + len(MAGIC) > F.col("body"))
    return (placed.join(records, "file").filter(inside).select("file", "body", "length", "begin", "value")
            .groupBy("file", "body").applyInArrow(join, "file string, body long, joined_bytes long, joined_digest string"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: payload, record type and the page that a revisit refers to."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
