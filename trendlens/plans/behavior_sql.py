"""Reference SQL (DuckDB dialect) for the behaviour-log jobs.

Each constant states, by brute force over the raw ``behavior_log`` table,
what one job returns: rows are parsed with the same rules, the arrival-order
watermark is a running window over ``msg_id`` and every row is paired with
each of its windows.  Tests run these statements in DuckDB and compare them
with the Spark jobs.
"""

# Valid rows of behavior_log, typed.  Numbers are trimmed of space, tab, CR and LF.
PARSED_BEHAVIOR_CTE = r"""
behavior_fields AS (
  SELECT msg_id, topic_part, ingest_ts, line, string_split(line, ',') AS f FROM behavior_log
), behavior_trimmed AS (
  SELECT msg_id, topic_part, ingest_ts, line, len(f) AS n,
         trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS u_txt,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS i_txt,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS c_txt,
         f[4] AS behavior,
         trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS t_txt
  FROM behavior_fields
), behavior_typed AS (
  SELECT msg_id, topic_part, ingest_ts, line, n, behavior,
         CASE WHEN regexp_full_match(u_txt, '[+-]?[0-9]+') THEN TRY_CAST(u_txt AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i_txt, '[+-]?[0-9]+') THEN TRY_CAST(i_txt AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(c_txt, '[+-]?[0-9]+') THEN TRY_CAST(c_txt AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS ts_s
  FROM behavior_trimmed
), parsed AS (
  SELECT msg_id, topic_part, ingest_ts, user_id, item_id, category_id, behavior, ts_s
  FROM behavior_typed
  WHERE line IS NOT NULL AND n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND category_id IS NOT NULL AND ts_s IS NOT NULL
), timed AS (
  SELECT *, ts_s * 1000 AS t,
         max(ts_s * 1000) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM parsed
)"""

PARSE_USER_BEHAVIOR_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, user_id, item_id, category_id, behavior, make_timestamp(ts_s * 1000000) AS ts FROM parsed
"""

BEHAVIOR_REJECTS_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT b.msg_id, b.line, 'rejected' AS reason FROM behavior_log b ANTI JOIN parsed p ON b.msg_id = p.msg_id
"""

FILTER_PAGE_VIEWS_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, user_id, item_id, category_id, behavior, make_timestamp(ts_s * 1000000) AS ts
FROM parsed WHERE behavior = 'pv'
"""

# Every (page view, window) pair of 1-hour windows sliding by 5 minutes; `accepted`
# applies the arrival-order rule: no earlier valid row at or after the window end.
ITEM_PAIRS_CTE = f"""{PARSED_BEHAVIOR_CTE}, pairs AS (
  SELECT msg_id, item_id, category_id, t, m,
         (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS window_end_ms
  FROM timed, generate_series(1, 12) AS g(k)
  WHERE behavior = 'pv'
), accepted AS (
  SELECT * FROM pairs WHERE m IS NULL OR m < window_end_ms
)"""

ITEM_WINDOW_COUNTS_SQL = f"""
WITH {ITEM_PAIRS_CTE}
SELECT window_end_ms, item_id, count(*) AS cnt FROM pairs GROUP BY window_end_ms, item_id
"""

ITEM_WINDOW_COUNTS_TS_SQL = f"""
WITH {ITEM_PAIRS_CTE}
SELECT item_id, make_timestamp(window_end_ms * 1000) AS window_end, count(*) AS cnt
FROM pairs GROUP BY window_end_ms, item_id
"""

RANK_IN_WINDOW_SQL = f"""
WITH {ITEM_PAIRS_CTE}, c AS (
  SELECT window_end_ms, item_id, count(*) AS cnt FROM pairs GROUP BY window_end_ms, item_id
)
SELECT window_end_ms, item_id, cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
FROM c
"""

TOPN_FINAL_SQL = f"""
SELECT * FROM ({RANK_IN_WINDOW_SQL}) WHERE row_num <= 5
"""

ACCEPTED_ITEM_COUNTS_SQL = f"""
WITH {ITEM_PAIRS_CTE}
SELECT window_end_ms, item_id, count(*) AS cnt FROM accepted GROUP BY window_end_ms, item_id
"""

HOT_ITEMS_SQL = f"""
WITH {ITEM_PAIRS_CTE}, c AS (
  SELECT window_end_ms, item_id, count(*) AS cnt FROM accepted GROUP BY window_end_ms, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM c
)
SELECT window_end_ms, item_id, cnt, row_num FROM r WHERE row_num <= 5
"""

HOT_ITEMS_TS_SQL = f"""
SELECT item_id, make_timestamp(window_end_ms * 1000) AS window_end, cnt, row_num FROM ({HOT_ITEMS_SQL})
"""

HOT_CATEGORIES_SQL = f"""
WITH {ITEM_PAIRS_CTE}, c AS (
  SELECT window_end_ms, category_id, count(*) AS cnt FROM accepted GROUP BY window_end_ms, category_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, category_id) AS row_num FROM c
)
SELECT window_end_ms, category_id, cnt, row_num FROM r WHERE row_num <= 5
"""

HOT_ITEMS_PER_CATEGORY_SQL = f"""
WITH {ITEM_PAIRS_CTE}, c AS (
  SELECT window_end_ms, category_id, item_id, count(*) AS cnt FROM accepted
  GROUP BY window_end_ms, category_id, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id) AS row_num
  FROM c
)
SELECT window_end_ms, category_id, item_id, cnt, row_num FROM r WHERE row_num <= 3
"""

BEHAVIOR_LATE_ROWS_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, item_id, make_timestamp(ts_s * 1000000) AS ts FROM timed
WHERE behavior = 'pv' AND m IS NOT NULL AND m >= (CAST(floor(t / 300000) AS BIGINT) + 12) * 300000
"""

WATERMARK_ASCENDING_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, t AS event_ms, m - 1 AS watermark_ms, coalesce(t <= m - 1, false) AS late FROM timed
"""

GLOBAL_SORT_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT row_number() OVER (ORDER BY ts_s, msg_id) AS pos, msg_id, make_timestamp(ts_s * 1000000) AS ts FROM parsed
"""

STREAM_TO_VIEW_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, item_id, behavior, make_timestamp(ts_s * 1000000) AS ts FROM parsed
"""

TOPIC_CSV_TABLE_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT msg_id, topic_part, ingest_ts, user_id, item_id, category_id, behavior,
       make_timestamp(ts_s * 1000000) AS ts
FROM parsed
"""

RANKING_REPORT_ITEMS_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end_ms,
       '窗口结束时间：' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || row_num || ': ' || chr(9) || '商品ID = ' || item_id || chr(9) || '热门度 = ' || cnt || chr(10),
                     '' ORDER BY row_num)
       || chr(10) || repeat('=', 34) || chr(10) || chr(10) AS report
FROM h GROUP BY window_end_ms
"""

# The shared event table as page views: view events, integer property k as item.
HOT_ITEMS_EVENTS_SQL = r"""
WITH v AS (
  SELECT TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS item_id, epoch_ms(ts) AS t
  FROM events
  WHERE event_type = 'view' AND ts IS NOT NULL
    AND json_type(TRY_CAST(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT')
), c AS (
  SELECT (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS window_end_ms, item_id, count(*) AS cnt
  FROM v, generate_series(1, 12) AS g(k) WHERE item_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM c
)
SELECT window_end_ms, item_id, cnt, row_num FROM r WHERE row_num <= 5
"""

PAGE_VIEWS_PER_HOUR_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, count(*) AS pv
FROM parsed WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_PER_HOUR_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM parsed WHERE behavior = 'pv' GROUP BY 1
"""

# A buyer or carter acted within a day of one of their views of the item.
PURCHASE_FUNNEL_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, e AS (
  SELECT DISTINCT item_id, user_id, behavior, CAST(ts_s AS HUGEINT) AS s FROM parsed
), followed AS (
  SELECT DISTINCT a.item_id, a.user_id, a.behavior FROM e a JOIN e v
    ON v.item_id = a.item_id AND v.user_id = a.user_id AND v.behavior = 'pv' AND a.s BETWEEN v.s AND v.s + 86400
), viewers AS (
  SELECT item_id, count(DISTINCT user_id) AS viewers FROM e WHERE behavior = 'pv' GROUP BY item_id
), acted AS (
  SELECT item_id, count(*) FILTER (behavior = 'cart') AS carters, count(*) FILTER (behavior = 'buy') AS buyers
  FROM followed GROUP BY item_id
)
SELECT item_id, viewers, carters, buyers, buyers / viewers AS conversion FROM viewers JOIN acted USING (item_id)
"""

RISING_ITEMS_SQL = f"""
WITH {ITEM_PAIRS_CTE}, c AS (
  SELECT window_end_ms, item_id, count(*) AS cnt FROM pairs GROUP BY window_end_ms, item_id
), g AS (
  SELECT c.window_end_ms, c.item_id, c.cnt, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS growth
  FROM c LEFT JOIN c p ON p.item_id = c.item_id AND p.window_end_ms = c.window_end_ms - 3600000
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY growth DESC, item_id) AS row_num FROM g WHERE growth > 0
)
SELECT window_end_ms, item_id, cnt, prev_cnt, growth, row_num FROM r WHERE row_num <= 5
"""

ARRIVAL_DELAYS_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, d AS (
  SELECT topic_part, CAST(greatest(least(CAST(floor(epoch_us(ingest_ts) / 1000000) AS HUGEINT) - ts_s,
         9223372036854775807), -9223372036854775808) AS BIGINT) AS delay FROM parsed
)
SELECT topic_part, count(*) AS messages, quantile_disc(delay, 0.5) AS p50_s, quantile_disc(delay, 0.95) AS p95_s,
       quantile_disc(delay, 0.99) AS p99_s, max(delay) AS max_s
FROM d GROUP BY topic_part
"""

BEHAVIOR_HISTORY_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}
SELECT min(msg_id) AS first_msg_id, user_id, item_id, category_id, behavior, ts_s, count(*) AS deliveries
FROM parsed GROUP BY user_id, item_id, category_id, behavior, ts_s
"""
