"""A row lies in many sliding windows; they are written out only after the last shuffle that counts them."""

import pytest
from tables import behavior_rows, numbered, write_tables
from trendlens.plans import behavior_studies, hot_pages, relational
from trendlens.streaming import jobs
from trendlens.streaming.deadlines import Deadlines


def steps_above_first_exchange(df) -> str:
    """The part of the plan that runs after the last shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def test_page_windows_are_not_shuffled(spark, scratch_dir):
    # Made-up log lines.
    lines = [f"192.0.2.1 - - 04/03/2024:10:00:0{i} +0000 GET /a" for i in range(3)]
    folder = write_tables(spark, scratch_dir, access_log=numbered(lines))
    counts = hot_pages.page_window_counts(spark, folder)
    assert "explode(sequence(" in steps_above_first_exchange(counts)
    assert sorted({r["cnt"] for r in counts.collect()}) == [3]


def test_late_rows_are_not_broadcast(spark, scratch_dir):
    pages = jobs.page_revisions(scratch_dir)
    rows = spark.createDataFrame([(1, "/a", 5_000, True, 9_000)], "seq long, url string, t_ms long, counted boolean, passed long")
    panes = spark.createDataFrame([(1, 1, "/a", 1)], "pane long, first int, url string, n long")
    late = pages._late_rows(spark, rows, panes, [], None, 20_000)
    assert "BroadcastHashJoin" not in late._jdf.queryExecution().executedPlan().toString()


def test_streaming_state_holds_panes(spark, scratch_dir):
    """A request lies in 120 windows and is one row of state."""
    topn = jobs.hot_pages_topn(scratch_dir)
    topn.late_columns = ("url",)
    topn.process(spark.createDataFrame([(1_709_510_400_000, "/a", True)], "t_ms long, url string, counted boolean"), 0)
    assert spark.read.parquet(f"{scratch_dir}/panes/batch_id=0").count() == 1


def test_settlements_are_not_broadcast(spark, scratch_dir):
    spark.createDataFrame([(1, 5)], "order_id long, settled_s long").write.parquet(f"{scratch_dir}/settled/batch_id=0")
    due = spark.createDataFrame([(1, 9), (2, 9)], "order_id long, due_s long")
    left = Deadlines(scratch_dir)._unsettled(due, [0])
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in left.collect()] == [(2, 9)]


def windows_follow_items(df, step: str) -> bool:
    """Whether the plan deals counts by item before it runs ``step``, which writes out the windows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return 0 <= plan.find(step) < plan.find("hashpartitioning(item_id")


def views(spark, folder: str) -> str:
    return write_tables(spark, folder, behavior_log=behavior_rows(["1,10,3,pv,1709510400"] * 2))


def test_rising_windows_are_written_after_counting(spark, scratch_dir):
    assert windows_follow_items(behavior_studies.rising_items(spark, views(spark, scratch_dir)), "explode(sequence(")


def test_accepted_page_windows_are_not_shuffled(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, access_log=numbered(["192.0.2.1 - - 04/03/2024:10:00:00 +0000 GET /a"]))
    assert "explode(sequence(" in steps_above_first_exchange(hot_pages.accepted_page_counts(spark, folder))


@pytest.mark.parametrize("query", [relational.hot_items_sql, relational.hot_items_table,
                                   relational.item_window_counts_dsl, relational.item_window_counts_sql])
def test_views_are_not_copied_into_every_window(spark, scratch_dir, query):
    """Two views of an item in one place are one count until windows are written out."""
    found = query(spark, views(spark, scratch_dir))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["cnt"] for r in found.collect()] == [2] * 12
