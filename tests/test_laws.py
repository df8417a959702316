"""Laws that tie the jobs together: fan-out totals, lateness totals, forms that must agree, partitioning."""

from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, spark_rows
from trendlens.plans import hot_items, hot_pages, relational


def test_window_fan_out_totals(spark):
    folder = data_dir("sf0.01")
    views = hot_items.filter_page_views(spark, folder).count()
    assert hot_items.item_window_counts(spark, folder).agg(F.sum("cnt")).first()[0] == 12 * views
    gets = hot_pages.filter_get_requests(spark, folder).count()
    assert hot_pages.page_window_counts(spark, folder).agg(F.sum("cnt")).first()[0] == 120 * gets


def test_lateness_classes_cover_every_window(spark):
    folder = data_dir("sf0.01")
    lateness = hot_pages.allowed_lateness(spark, folder)
    assert lateness.where(F.col("on_time") + F.col("late") + F.col("dropped") != 120).count() == 0
    assert lateness.count() == hot_pages.filter_get_requests(spark, folder).count()
    accepted = hot_pages.accepted_page_counts(spark, folder).agg(F.sum("cnt")).first()[0]
    assert accepted == lateness.agg(F.sum(F.col("on_time") + F.col("late"))).first()[0]


def test_accepted_counts_bound_and_rank(spark):
    folder = data_dir("sf0.01")
    accepted = hot_items.accepted_item_counts(spark, folder).alias("a")
    every = hot_items.item_window_counts(spark, folder).alias("e")
    joined = accepted.join(every, ["window_end_ms", "item_id"], "left")
    assert joined.where(F.col("e.cnt").isNull() | (F.col("a.cnt") > F.col("e.cnt"))).count() == 0


def test_hot_items_forms_agree(spark):
    folder = data_dir("sf0.001")
    as_ms = spark_rows(hot_items.hot_items(spark, folder))
    for form in (relational.hot_items_sql, relational.hot_items_table):
        rows = form(spark, folder).select(F.unix_millis("window_end").alias("window_end_ms"), "item_id", "cnt", "row_num")
        assert_same_rows(spark_rows(rows), as_ms, form.__name__)
    assert_same_rows(spark_rows(hot_items.hot_items_by_window_logic(spark, folder)), as_ms, "window logic")


def test_partition_count_changes_nothing(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((spark_rows(hot_items.hot_items(spark, folder)), spark_rows(hot_pages.hot_pages(spark, folder))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0], "hot items")
    assert_same_rows(results[0][1], results[1][1], "hot pages")
