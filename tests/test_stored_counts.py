"""How the window counts of a stream are stored."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tables import numbered, write_tables
from trendlens.plans import hot_pages
from trendlens.session import prepare
from trendlens.streaming import jobs
from trendlens.streaming.windowed_topn import WindowedTopN


@pytest.mark.parametrize("batches", [1, 3])
def test_window_counts_are_stored_as_stretches(spark, scratch_dir, batches):
    """A page requested once has one count in its 120 windows: few stored rows, and 120 when read."""
    lines = [f"192.0.2.1 - - 04/03/2024:10:{m:02d}:00 +0000 GET /{m}" for m in range(0, 40, 2)]
    write_tables(spark, scratch_dir, access_log=numbered(lines))
    run, topn = jobs._replayed_pages(spark, scratch_dir, batches)
    updates = topn.emissions(spark, "updates")
    assert updates.where("kind = 'fire'").groupBy("url").count().where("count <> 120").count() == 0
    assert updates.select("url").distinct().count() == len(lines)
    stored = sum(spark.read.parquet(path).count() for path in glob.glob(f"{run.output}/updates/batch_id=*"))
    assert stored <= 4 * len(lines)


def test_steps_of_a_micro_batch_read_stored_requests(spark, scratch_dir, monkeypatch):
    """Counting takes the stored columns that it needs, not a cached copy of every log line."""
    # Made-up log lines, one of them broken.
    lines = ["192.0.2.1 - - 04/03/2024:10:00:00 +0000 GET /a", "192.0.2.1 - - 31/02/2024:10:00:00 +0000 GET /b"]
    write_tables(spark, scratch_dir, access_log=numbered(lines))
    plans, process = [], WindowedTopN.process

    def watched(self, batch, *args, **named):
        plans.append(batch.select("url", "t_ms")._jdf.queryExecution().executedPlan().toString())
        return process(self, batch, *args, **named)

    monkeypatch.setattr(WindowedTopN, "process", watched)
    run, topn = jobs._replayed_pages(spark, scratch_dir, 1)
    assert len(plans) == 1 and "InMemoryTableScan" not in plans[0] and "line" not in plans[0]
    assert [r["url"] for r in topn.emissions(spark, "parsed").collect()] == ["/a"]
    assert [r["line"] for r in topn.emissions(spark, "rejects").collect()] == lines[1:]


def test_one_pass_counts_fired_and_corrected_windows(spark, scratch_dir):
    """A late request corrects its page, and the corrected ranking still holds the pages it did not touch."""
    topn = jobs.hot_pages_topn(scratch_dir)
    topn.late_columns = ("url",)
    start = 1_709_510_400_000
    batches = [[(start, "/a"), (start, "/a"), (start, "/b"), (start + 610_000, "/c")], [(start + 590_000, "/b")]]
    for batch_id, rows in enumerate(batches):
        topn.process(spark.createDataFrame([(*row, True) for row in rows], "t_ms long, url string, counted boolean"), batch_id)
    # Before the second batch the windows up to 609 s after the start have fired.
    late = topn.emissions(spark, "updates").where("batch_id = 1")
    assert sorted((r["kind"], r["window_end_ms"] - start, r["url"], r["cnt"]) for r in late.collect()) == [
        ("late", 595_000, "/b", 2), ("late", 600_000, "/b", 2), ("late", 605_000, "/b", 1)]
    ranked = topn.emissions(spark, "rankings").where("batch_id = 1").orderBy("window_end_ms", "row_num").collect()
    assert [(r["window_end_ms"] - start, r["url"], r["cnt"]) for r in ranked] == [
        (595_000, "/a", 2), (595_000, "/b", 2), (600_000, "/a", 2), (600_000, "/b", 2), (605_000, "/b", 1)]
    unchanged = spark.read.parquet(f"{scratch_dir}/updates/batch_id=1").where("kind IS NULL")
    assert {r["url"] for r in unchanged.where(F.col("last_end_ms") >= start + 595_000).collect()} == {"/a"}


def test_a_long_address_is_not_stored_for_every_window(spark, scratch_dir):
    """Page counts hold a URL in 120 windows; their files store its text about once."""
    text = "x" * 3_000
    lines = [f"192.0.2.1 - - 04/03/2024:10:00:00 +0000 GET /{i}/{text}" for i in range(4_000)]
    write_tables(spark, scratch_dir, access_log=numbered(lines))
    hot_pages.accepted_page_counts(spark, scratch_dir).write.parquet(f"{scratch_dir}/counts")
    stored = 0
    for path in glob.glob(f"{scratch_dir}/counts/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        stored += sum(meta.row_group(g).column(1).total_uncompressed_size for g in range(meta.num_row_groups))
    assert 4_000 * len(text) < stored < 2 * 4_000 * len(text)
