"""Every query with reference SQL must return exactly the rows DuckDB computes by brute force."""

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from trendlens.plans import behavior_sql, behavior_studies, history, hot_items, hot_pages
from trendlens.plans import order_sql, orders, page_paths, pages_sql, relational, sensor_sql, sensors, text, text_sql

CASES = [
    (hot_items.parse_user_behavior, behavior_sql.PARSE_USER_BEHAVIOR_SQL),
    (hot_items.filter_page_views, behavior_sql.FILTER_PAGE_VIEWS_SQL),
    (relational.topic_csv_table, behavior_sql.TOPIC_CSV_TABLE_SQL),
    (relational.stream_to_view, behavior_sql.STREAM_TO_VIEW_SQL),
    (hot_items.item_window_counts, behavior_sql.ITEM_WINDOW_COUNTS_SQL),
    (relational.item_window_counts_dsl, behavior_sql.ITEM_WINDOW_COUNTS_TS_SQL),
    (relational.item_window_counts_sql, behavior_sql.ITEM_WINDOW_COUNTS_TS_SQL),
    (hot_items.rank_all_items, behavior_sql.RANK_IN_WINDOW_SQL),
    (hot_items.top_items_complete, behavior_sql.TOPN_FINAL_SQL),
    (hot_items.hot_items, behavior_sql.HOT_ITEMS_SQL),
    (hot_items.accepted_item_counts, behavior_sql.ACCEPTED_ITEM_COUNTS_SQL),
    (hot_items.behavior_late_rows, behavior_sql.BEHAVIOR_LATE_ROWS_SQL),
    (hot_items.watermark_ascending, behavior_sql.WATERMARK_ASCENDING_SQL),
    (hot_items.hot_categories, behavior_sql.HOT_CATEGORIES_SQL),
    (hot_items.hot_items_per_category, behavior_sql.HOT_ITEMS_PER_CATEGORY_SQL),
    (relational.hot_items_sql, behavior_sql.HOT_ITEMS_TS_SQL),
    (relational.hot_items_table, behavior_sql.HOT_ITEMS_TS_SQL),
    (hot_items.ranking_report_items, behavior_sql.RANKING_REPORT_ITEMS_SQL),
    (hot_items.global_sort, behavior_sql.GLOBAL_SORT_SQL),
    (hot_items.hot_items_events, behavior_sql.HOT_ITEMS_EVENTS_SQL),
    (hot_items.page_views_per_hour, behavior_sql.PAGE_VIEWS_PER_HOUR_SQL),
    (hot_items.unique_visitors_per_hour, behavior_sql.UNIQUE_VISITORS_PER_HOUR_SQL),
    (behavior_studies.purchase_funnel, behavior_sql.PURCHASE_FUNNEL_SQL),
    (behavior_studies.rising_items, behavior_sql.RISING_ITEMS_SQL),
    (behavior_studies.arrival_delays, behavior_sql.ARRIVAL_DELAYS_SQL),
    (history.behavior_history, behavior_sql.BEHAVIOR_HISTORY_SQL),
    (behavior_studies.also_viewed, order_sql.ALSO_VIEWED_SQL),
    (orders.parse_order_event, order_sql.PARSE_ORDER_EVENT_SQL),
    (orders.order_last_view, order_sql.ORDER_LAST_VIEW_SQL),
    (orders.visit_funnel, order_sql.VISIT_FUNNEL_SQL),
    (hot_pages.parse_access_log, pages_sql.PARSE_ACCESS_LOG_SQL),
    (hot_pages.filter_get_requests, pages_sql.FILTER_GET_REQUESTS_SQL),
    (hot_pages.page_window_counts, pages_sql.PAGE_WINDOW_COUNTS_SQL),
    (hot_pages.accepted_page_counts, pages_sql.ACCEPTED_PAGE_COUNTS_SQL),
    (hot_pages.hot_pages, pages_sql.HOT_PAGES_SQL),
    (hot_pages.allowed_lateness, pages_sql.ALLOWED_LATENESS_SQL),
    (hot_pages.late_side_output, pages_sql.LATE_SIDE_OUTPUT_SQL),
    (hot_pages.watermark_bounded, pages_sql.WATERMARK_BOUNDED_SQL),
    (hot_pages.ranking_report_pages, pages_sql.RANKING_REPORT_PAGES_SQL),
    (page_paths.page_paths, order_sql.PAGE_PATHS_SQL),
    (hot_pages.hot_pages_events, pages_sql.HOT_PAGES_EVENTS_SQL),
    (sensors.parse_sensor_reading, sensor_sql.PARSE_SENSOR_READING_SQL),
    (sensors.sensor_select_sql, sensor_sql.SENSOR_SELECT_SQL),
    (sensors.sensor_select_dsl, sensor_sql.SENSOR_SELECT_SQL),
    (sensors.window_tumbling, sensor_sql.WINDOW_TUMBLING_SQL),
    (sensors.window_sliding, sensor_sql.WINDOW_SLIDING_SQL),
    (sensors.window_session, sensor_sql.WINDOW_SESSION_SQL),
    (sensors.window_processing_time, sensor_sql.WINDOW_PROCESSING_TIME_SQL),
    (sensors.window_count, sensor_sql.WINDOW_COUNT_SQL),
    (sensors.sink_search_index, sensor_sql.SINK_SEARCH_INDEX_SQL),
    (sensors.sink_hash_store, sensor_sql.SINK_HASH_STORE_SQL),
    (text.tokenize_lines, text_sql.TOKENIZE_LINES_SQL),
    (text.word_count, text_sql.WORD_COUNT_SQL),
    (text.word_count_documents, text_sql.WORD_COUNT_DOCUMENTS_SQL),
    (text.sink_console, text_sql.SINK_CONSOLE_SQL),
    (text.side_file_table, text_sql.SIDE_FILE_TABLE_SQL),
    (text.side_file_enrich, text_sql.SIDE_FILE_ENRICH_SQL),
    (text.sink_topic, text_sql.SINK_TOPIC_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duck_rows(sql, folder), query.__name__)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejects_partition_the_input(spark, scale):
    """Every message is either parsed or rejected, never both, never neither."""
    folder = data_dir(scale)
    for parsed, rejected, table, key in [
        (hot_items.parse_user_behavior, hot_items.behavior_rejects, "behavior_log", "msg_id"),
        (hot_pages.parse_access_log, hot_pages.access_log_rejects, "access_log", "seq"),
        (sensors.parse_sensor_reading, sensors.sensor_rejects, "sensor_log", "seq"),
        (orders.parse_order_event, orders.order_rejects, "order_log", "seq"),
    ]:
        good = {r[0] for r in parsed(spark, folder).select(key).collect()}
        bad_rows = rejected(spark, folder).collect()
        bad = {r[key] for r in bad_rows}
        assert all(r["reason"] for r in bad_rows)
        every = {r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect()}
        assert good.isdisjoint(bad) and good | bad == every
