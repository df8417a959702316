"""Hand-built cases: window edges, ties, lateness, tokens, parser edge cases and report layout."""

import datetime as dt

from tables import behavior_rows, numbered, write_tables
from trendlens.plans import hot_items, hot_pages, sensors, text

JAN1 = 1704067200  # 2024-01-01 00:00:00 UTC


def test_hot_items_window_edge_tie_and_filter(spark, scratch_dir):
    lines = ["1,10,1,pv,1704067200", "2,10,1,pv,1704067499", "3,30,3,pv,1704067500",
             "4,20,2,pv,1704067500", "5,20,2,buy,1704067501"]
    folder = write_tables(spark, scratch_dir, behavior_log=behavior_rows(lines))
    rows = hot_items.hot_items(spark, folder).collect()
    assert len(rows) == 36
    by_window = {}
    for r in rows:
        by_window.setdefault(r["window_end_ms"], []).append((r["row_num"], r["item_id"], r["cnt"]))
    assert len(by_window) == 13
    first = (JAN1 + 300) * 1000
    assert sorted(by_window[first]) == [(1, 10, 2)]
    for k in range(2, 13):
        assert sorted(by_window[(JAN1 + 300 * k) * 1000]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    assert sorted(by_window[(JAN1 + 300 * 13) * 1000]) == [(1, 20, 1), (2, 30, 1)]

    report = hot_items.ranking_report_items(spark, folder).where(f"window_end_ms = {first}").first()["report"]
    assert report == ("窗口结束时间：2024-01-01 00:05:00.0\nNO1: \t商品ID = 10\t热门度 = 2\n\n"
                      "==================================\n\n")


def test_behavior_parser_edge_cases(spark, scratch_dir):
    # Made-up messages covering each way a line can be malformed.
    lines = [
        "1,2,3,pv,4",                      # valid
        " 1 ,\t2, 3 ,pv ,4\r",             # padded numbers valid, behaviour kept as written
        "+1,2,3,PV,4,extra",               # sign and trailing field are fine
        "user_id,item_id,category_id,behavior,timestamp",
        "",
        None,
        "1,2,3,pv",                        # too few fields
        "1,2,x,pv,4",                      # non-numeric
        "1,2,3000000000,pv,4",             # category outside 32 bits
        "9223372036854775808,2,3,pv,4",    # user outside 64 bits
        "1,2,3,,4",                        # empty behaviour is allowed
    ]
    folder = write_tables(spark, scratch_dir, behavior_log=behavior_rows(lines))
    parsed = {r["msg_id"]: r for r in hot_items.parse_user_behavior(spark, folder).collect()}
    assert sorted(parsed) == [1, 2, 3, 11]
    assert parsed[2]["behavior"] == "pv " and parsed[2]["user_id"] == 1
    assert parsed[3]["behavior"] == "PV" and parsed[11]["behavior"] == ""
    rejected = {r["msg_id"] for r in hot_items.behavior_rejects(spark, folder).collect()}
    assert rejected == {4, 5, 6, 7, 8, 9, 10}
    pv = {r["msg_id"] for r in hot_items.filter_page_views(spark, folder).collect()}
    assert pv == {1}


def _log(ts: str, method: str, url: str) -> str:
    return f"192.0.2.1 - - {ts} +0000 {method} {url}"


def test_hot_pages_lateness_trace(spark, scratch_dir):
    trace = [("17/05/2015:10:25:49", "GET", "/a"), ("17/05/2015:10:25:50", "GET", "/a"),
             ("17/05/2015:10:25:51", "GET", "/b"), ("17/05/2015:10:25:52", "POST", "/c"),
             ("17/05/2015:10:25:46", "GET", "/b"), ("17/05/2015:10:25:47", "GET", "/b"),
             ("17/05/2015:10:25:53", "GET", "/a"), ("17/05/2015:10:26:51", "GET", "/a"),
             ("17/05/2015:10:25:48", "GET", "/a"), ("17/05/2015:10:15:54", "GET", "/a"),
             ("17/05/2015:10:15:55", "GET", "/a")]
    folder = write_tables(spark, scratch_dir, access_log=numbered([_log(*t) for t in trace]))
    lateness = {r["seq"]: (r["on_time"], r["late"], r["dropped"])
                for r in hot_pages.allowed_lateness(spark, folder).collect()}
    assert lateness == {1: (120, 0, 0), 2: (120, 0, 0), 3: (120, 0, 0), 5: (119, 1, 0), 6: (119, 1, 0),
                        7: (120, 0, 0), 8: (120, 0, 0), 9: (107, 12, 1), 10: (0, 0, 120), 11: (0, 1, 119)}
    assert [r["seq"] for r in hot_pages.late_side_output(spark, folder).collect()] == [10]
    end = int(dt.datetime(2015, 5, 17, 10, 25, 50, tzinfo=dt.timezone.utc).timestamp() * 1000)
    ranking = hot_pages.hot_pages(spark, folder).where(f"window_end_ms = {end}").orderBy("row_num").collect()
    assert [(r["url"], r["cnt"]) for r in ranking] == [("/b", 2), ("/a", 1)]


def test_access_log_parser_edge_cases(spark, scratch_dir):
    # Made-up log lines with bad dates, shifted fields and a combined-format line.
    lines = [_log("04/03/2024:00:00:01", "GET", "/x\r"),
             _log("31/02/2024:00:00:01", "GET", "/y"),
             _log("4/3/2024:00:00:01", "GET", "/y"),
             _log("2024-03-04T00:00:01", "GET", "/y"),
             "192.0.2.1  - - 04/03/2024:00:00:01 +0000 GET /shifted",
             '192.0.2.1 - - [04/03/2024:00:00:01 +0000] "GET /y HTTP/1.1" 200 5',
             "192.0.2.1 - - 04/03/2024:00:00:01 +0000 GET",
             ""]
    folder = write_tables(spark, scratch_dir, access_log=numbered(lines))
    parsed = hot_pages.parse_access_log(spark, folder).collect()
    assert [(r["seq"], r["url"]) for r in parsed] == [(1, "/x\r")]
    rejected = sorted(r["seq"] for r in hot_pages.access_log_rejects(spark, folder).collect())
    assert rejected == [2, 3, 4, 5, 6, 7, 8]


def test_sensor_parser_and_number_text(spark, scratch_dir):
    # Made-up readings: decimal comma, NaN, exponent, junk and padded values.
    lines = ["s1,100,31", "s1,101,36,6", "s1,102,NaN", "s1,103,1.0E7", "s1,104,-", "s1,105,err",
             "s1,106,", "S1 ,107, -273.2 ", "s1,x,1", "s1,108"]
    now = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    folder = write_tables(spark, scratch_dir, sensor_log=[(i + 1, now, line) for i, line in enumerate(lines)])
    parsed = {r["seq"]: r for r in sensors.parse_sensor_reading(spark, folder).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 8]
    assert parsed[2]["temperature"] == 36.0 and parsed[8]["id"] == "S1 "
    docs = {r["seq"]: r["temps"] for r in sensors.sink_search_index(spark, folder).collect()}
    assert docs == {1: "31.0", 2: "36.0", 3: "NaN", 4: "1.0E7", 8: "-273.2"}
    latest = {r["field"]: r["value"] for r in sensors.sink_hash_store(spark, folder).collect()}
    assert latest == {"s1": "1.0E7", "S1 ": "-273.2"}


def test_windows_edges(spark, scratch_dir):
    now = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    lines = ["a,0,1", "a,14,5", "a,15,NaN", "a,30,2", "a,45,3", "b,10,7"]
    folder = write_tables(spark, scratch_dir, sensor_log=[(i + 1, now, line) for i, line in enumerate(lines)])
    tumbling = {(r["id"], int(r["window_start"].timestamp())): (r["cnt"], r["min_temp"], r["max_temp"])
                for r in sensors.window_tumbling(spark, folder).collect()}
    assert tumbling[("a", 0)] == (2, 1.0, 5.0)
    cnt, lo, hi = tumbling[("a", 15)]
    assert cnt == 1 and lo != lo and hi != hi  # NaN only
    sliding = sorted((r["id"], int(r["window_start"].timestamp()), r["cnt"])
                     for r in sensors.window_sliding(spark, folder).collect())
    assert ("a", 0, 2) in sliding and ("a", 10, 2) in sliding and ("b", 0, 1) in sliding
    sessions = sorted((r["id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["cnt"])
                      for r in sensors.window_session(spark, folder).collect())
    # 0, 14, 15, 30 and 45 are at most 15 s apart, so one session; 15 s apart merges.
    assert sessions == [("a", 0, 60, 5), ("b", 10, 25, 1)]
    groups = sensors.window_count(spark, folder, size=2).collect()
    assert sorted((r["id"], r["group_no"], r["first_seq"], r["last_seq"]) for r in groups) == [
        ("a", 0, 1, 2), ("a", 1, 3, 4)]


def test_tokens_word_count_console_and_side_file(spark, scratch_dir):
    lines = ["tea,tea tea Tea", "tea. (tea tea", "a  b  ", " a", "", "  ", "x\ty"]
    side = [(1, "a"), (2, ""), (3, "b")]
    folder = write_tables(spark, scratch_dir, text_lines=numbered(lines), side_lines=side)
    toks = {}
    for r in text.tokenize_lines(spark, folder).collect():
        toks.setdefault(r["line_id"], []).append((r["pos"], r["token"]))
    assert [t for _, t in sorted(toks[3])] == ["a", "", "b"]
    assert [t for _, t in sorted(toks[4])] == ["", "a"]
    assert [t for _, t in sorted(toks[5])] == [""]
    assert 6 not in toks
    assert [t for _, t in sorted(toks[7])] == ["x\ty"]
    counts = {r["word"]: r["cnt"] for r in text.word_count(spark, folder).collect()}
    assert [counts[w] for w in ("tea", "Tea", "tea,tea", "tea.", "(tea")] == [2, 1, 1, 1, 1]
    assert counts[""] == 3
    printed = {r["line"] for r in text.sink_console(spark, folder).collect()}
    assert "(tea,2)" in printed and "(,3)" in printed
    enriched = {r["line_id"]: r["enriched"] for r in text.side_file_enrich(spark, folder).collect()}
    assert enriched[1] == "[a, , b]：tea,tea tea Tea"


def test_global_sort_positions(spark, scratch_dir):
    lines = ["1,2,3,pv,77", "1,2,3,pv,15", "1,2,3,pv,92", "1,2,3,pv,77", "1,2,3,pv,8"]
    folder = write_tables(spark, scratch_dir, behavior_log=behavior_rows(lines))
    rows = hot_items.global_sort(spark, folder).orderBy("pos").collect()
    assert [int(r["ts"].timestamp()) for r in rows] == [8, 15, 77, 77, 92]
    assert [r["pos"] for r in rows] == list(range(1, 6))
    assert [r["msg_id"] for r in rows][2:4] == [1, 4]


def test_empty_tables_give_empty_results(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, behavior_log=[], access_log=[], sensor_log=[], text_lines=[],
                          side_lines=[])
    for query in (hot_items.hot_items, hot_items.global_sort, hot_items.behavior_late_rows, hot_items.hot_items_approx,
                  hot_pages.hot_pages, hot_pages.late_side_output, hot_pages.allowed_lateness,
                  sensors.window_session, sensors.window_count, sensors.sink_hash_store,
                  text.word_count, text.side_file_enrich):
        assert query(spark, folder).count() == 0, query.__name__
