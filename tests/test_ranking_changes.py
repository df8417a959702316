"""Changes of streaming rankings: equal to brute force, whatever happens between micro-batches."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from trendlens.plans import pages_sql
from trendlens.streaming import jobs, stream_sql
from trendlens.streaming.late_revisions import LateRevisions
from trendlens.streaming.ranking_changes import PaneLog, RankingChanges


@pytest.fixture()
def few_hours(scratch_dir):
    """The messages that arrive in the first hours, in a folder of their own."""
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "behavior_log.parquet"))
    first = pc.min(log["ingest_ts"]).as_py()
    pq.write_table(log.filter(pc.less(log["ingest_ts"], first + dt.timedelta(hours=6))),
                   os.path.join(scratch_dir, "behavior_log.parquet"))
    return scratch_dir


def test_hot_items_changes_match_brute_force(spark, few_hours):
    got = spark_rows(jobs.hot_items_changelog(spark, few_hours))
    assert_same_rows(got, duck_rows(stream_sql.HOT_ITEMS_CHANGES_SQL, few_hours))
    assert {r[1] for r in got} == {True, False}


def test_changes_fold_to_the_rankings(spark, few_hours):
    """Taking back what is retracted and adding what is added never fails, and leaves the rankings of the whole stream."""
    shown = set()
    for batch, is_add, item, end, cnt, row_num in sorted(spark_rows(jobs.hot_items_changelog(spark, few_hours))):
        (shown.add if is_add else shown.remove)((end // 1000, item, cnt, row_num))
    sql = stream_sql.HOT_ITEMS_BY_RESTART_SQL.replace("14400", "3600")
    assert shown == {r[:4] for r in duck_rows(sql, few_hours)}


def test_repeated_batch_changes_nothing(spark, scratch_dir):
    schema = "t_ms long, item long, counted boolean"
    batches = [[(5, 1, True), (12, 2, True), (None, 1, True), (13, 2, False)], [(14, 1, True), (14, 1, True), (31, 3, True)],
               [], [(25, 2, True), (3, 9, True), (33, 3, True)]]

    def run(folder, repeat):
        ranking = RankingChanges(os.path.join(scratch_dir, folder), "item", T.LongType(), size_ms=20, slide_ms=10, top=1)
        for n, rows in enumerate(batches):
            for _ in range(1 + repeat):
                ranking.process(spark.createDataFrame(rows, schema), n)
        return sorted(map(tuple, ranking.changes(spark).collect()))

    plain = run("once", False)
    assert run("twice", True) == plain
    assert plain == [
        (0, True, 10, 1, 1, 1), (0, True, 20, 1, 1, 1), (0, True, 30, 2, 1, 1),
        (1, False, 20, 1, 1, 1), (1, False, 30, 2, 1, 1), (1, True, 20, 1, 3, 1), (1, True, 30, 1, 2, 1),
        (1, True, 40, 3, 1, 1), (1, True, 50, 3, 1, 1),
        (3, False, 40, 3, 1, 1), (3, False, 50, 3, 1, 1), (3, True, 40, 3, 2, 1), (3, True, 50, 3, 2, 1)]


def test_shown_rows_are_read_once(spark, scratch_dir, monkeypatch):
    """A shown key that others overtake leaves the ranking, also if it was counted again; a shown row is read once."""
    read, shown = [], RankingChanges._shown

    def watched(self, *args):
        count = spark.sparkContext.accumulator(0)
        read.append(count)
        rows = shown(self, *args)
        return rows.mapInPandas(lambda parts: (count.add(len(p)) or p for p in parts), rows.schema)

    monkeypatch.setattr(RankingChanges, "_shown", watched)
    ranking = RankingChanges(scratch_dir, "item", T.LongType(), size_ms=10, slide_ms=10, top=2)
    batches = [[1, 1, 2, 2, 3], [1, 3, 3, 3, 4, 4, 4, 4], [5]]
    for n, items in enumerate(batches):
        ranking.process(spark.createDataFrame([(5, i, True) for i in items], "t_ms long, item long, counted boolean"), n)
    assert [count.value for count in read] == [0, 2, 2]
    assert sorted(map(tuple, ranking.changes(spark).collect())) == [
        (0, True, 10, 1, 2, 1), (0, True, 10, 2, 2, 2),
        (1, False, 10, 1, 2, 1), (1, False, 10, 2, 2, 2), (1, True, 10, 3, 4, 1), (1, True, 10, 4, 4, 2)]


@pytest.fixture(scope="module")
def busy_log(tmp_path_factory):
    """Made-up log lines of twelve minutes, a fifth of them up to two minutes late, a few not valid."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("log"))
    start, lines = dt.datetime(2024, 3, 4, 10), []
    for second in sorted(rng.uniform(0, 720) for _ in range(500)):
        at = start + dt.timedelta(seconds=int(second) - (rng.randrange(120) if rng.random() < 0.2 else 0))
        method, url = rng.choice(["GET"] * 5 + ["POST"]), f"/{'é' * rng.randrange(2)}{int(rng.expovariate(0.5))}"
        lines.append(rng.choice([f"192.0.2.1 - - {at:%d/%m/%Y:%H:%M:%S} +0000 {method} {url}"] * 30 + ["", "no request"]))
    pq.write_table(pa.table({"seq": pa.array(range(7, 7 + len(lines)), pa.int64()), "line": lines}),
                   os.path.join(folder, "access_log.parquet"))
    return folder


@pytest.mark.parametrize("batches", [1, 4])
def test_hot_pages_revisions_match_brute_force(spark, busy_log, batches):
    """One revision per late request, wherever micro-batches end and the job stops."""
    got = spark_rows(jobs.hot_pages_changelog(spark, busy_log, batches))
    assert_same_rows(got, duck_rows(stream_sql.HOT_PAGES_REVISIONS_SQL, busy_log))
    shown = set()
    for end, _, is_add, *row in sorted(got):
        (shown.add if is_add else shown.remove)((end, *row))
    assert shown == set(duck_rows(pages_sql.HOT_PAGES_SQL, busy_log))
    assert max(r[1] for r in got) > 2


def test_repeated_batch_revises_once(spark, scratch_dir):
    schema = "seq long, t_ms long, page string, counted boolean"
    batches = [[(1, 5, "b", True), (2, 8, "a", True)], [(3, 12, "a", True), (4, 7, "b", True), (5, 21, "x", False)],
               [(6, 9, "b", True), (7, None, "b", True), (8, 9, "c", True), (9, 60, "a", True), (10, 9, "a", True)]]

    def run(folder, repeat):
        pages = LateRevisions(os.path.join(scratch_dir, folder), "page", T.StringType(), size_ms=10, slide_ms=10,
                              delay_ms=0, lateness_ms=15, top=2)
        for n, rows in enumerate(batches):
            for _ in range(1 + repeat):
                pages.process(spark.createDataFrame(rows, schema), n)
        pages.finish(spark)
        return sorted(map(tuple, pages.changes(spark).collect()))

    plain = run("once", False)
    assert run("twice", True) == plain
    assert plain == [
        (10, 0, True, "a", 1, 1), (10, 0, True, "b", 1, 2),
        (10, 1, False, "a", 1, 1), (10, 1, False, "b", 1, 2), (10, 1, True, "a", 1, 2), (10, 1, True, "b", 2, 1),
        (10, 2, False, "b", 2, 1), (10, 2, True, "b", 3, 1),
        (20, 0, True, "a", 1, 1), (70, 0, True, "a", 1, 1)]


def test_late_rows_are_counted_only_in_their_windows(spark, scratch_dir, monkeypatch):
    """Counts of a late page are not written out for the windows it is on time in."""
    counted, counts = [], PaneLog.counts

    def watched(self, *args, **named):
        found = counts(self, *args, **named)
        counted.append(sorted(map(tuple, found.select("window_end_ms", "page", "cnt").collect())))
        return found

    monkeypatch.setattr(PaneLog, "counts", watched)
    pages = LateRevisions(scratch_dir, "page", T.StringType(), size_ms=100, slide_ms=10, delay_ms=0, lateness_ms=20, top=2)
    batches = [[(1, 5, "a", True), (2, 5, "a", True), (4, 7, "b", True), (5, 41, "b", True)],
               # Sequence number 6 comes twice.
               [(6, 3, "a", True), (6, 3, "a", True), (8, 35, "c", True), (9, 200, "b", False)]]
    for n, rows in enumerate(batches):
        pages.process(spark.createDataFrame(rows, "seq long, t_ms long, page string, counted boolean"), n)
    assert counted == [[], [(30, "a", 2), (40, "a", 2)]]
    late = [r for r in pages.changes(spark).collect() if r["revision"] > 0]
    assert sorted(tuple(r) for r in late if r["window_end_ms"] == 40) == [
        (40, 1, False, "a", 2, 1), (40, 1, True, "a", 3, 1), (40, 2, False, "a", 3, 1), (40, 2, True, "a", 4, 1)]
