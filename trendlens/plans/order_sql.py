"""Reference SQL (DuckDB dialect) for order events and for the studies that follow users from page to page."""

from trendlens.plans.behavior_sql import PARSED_BEHAVIOR_CTE
from trendlens.plans.pages_sql import PARSED_ACCESS_CTE

# Valid rows of order_log, typed.  Numbers are trimmed of space, tab, CR and LF; an empty deadline is null.
PARSED_ORDERS_CTE = r"""
order_fields AS (
  SELECT seq, recv_ts, f[4] AS event,
         list_transform(f, lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS v
  FROM (SELECT seq, recv_ts, string_split(line, ',') AS f FROM order_log WHERE line IS NOT NULL) WHERE len(f) >= 6
), order_numbers AS (
  SELECT seq, recv_ts, event, v[6] AS due_txt,
         list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS n
  FROM order_fields
), order_events AS (
  SELECT seq, recv_ts, n[1] AS order_id, n[2] AS user_id, n[3] AS item_id, event, n[5] AS ts_s, n[6] AS due_s
  FROM order_numbers
  WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[3] IS NOT NULL AND n[5] IS NOT NULL AND (due_txt = '' OR n[6] IS NOT NULL)
)"""

PARSE_ORDER_EVENT_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT * FROM order_events"

ORDER_LAST_VIEW_SQL = f"""
WITH {PARSED_ORDERS_CTE}, {PARSED_BEHAVIOR_CTE}, firsts AS (
  SELECT * FROM order_events WHERE event = 'create'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq, user_id, item_id, ts_s) = 1
)
SELECT o.order_id, o.user_id, o.item_id, v.msg_id AS view_msg_id, (o.ts_s - v.ts_s)::BIGINT AS delay_s
FROM firsts o LEFT JOIN parsed v ON v.behavior = 'pv' AND v.user_id = o.user_id AND v.item_id = o.item_id
  AND v.ts_s <= o.ts_s AND v.ts_s::HUGEINT >= o.ts_s::HUGEINT - 86400
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.ts_s DESC, v.msg_id) = 1
"""

VISIT_FUNNEL_SQL = f"""
WITH {PARSED_ORDERS_CTE}, {PARSED_BEHAVIOR_CTE}, acts AS (
  SELECT user_id, item_id, behavior AS act, ts_s::HUGEINT AS s, NULL AS order_id, NULL AS due_s
  FROM parsed WHERE behavior IN ('pv', 'cart')
  UNION ALL SELECT user_id, item_id, event, ts_s, order_id, due_s FROM order_events WHERE event = 'create'
), gaps AS (
  SELECT *, coalesce(s - lag(s) OVER (PARTITION BY user_id ORDER BY s) > 1800, true) AS starts FROM acts
), visits AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY s RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
), viewed AS (
  SELECT *, min(s) FILTER (act = 'pv') OVER (PARTITION BY user_id, visit, item_id) AS first_view,
         coalesce((SELECT min(ts_s) FROM order_events p WHERE p.event = 'pay' AND p.order_id = visits.order_id) <= due_s,
                  false) AS in_time
  FROM visits
)
SELECT user_id, min(s)::BIGINT AS start_s, max(s)::BIGINT AS end_s,
       count(DISTINCT item_id) FILTER (act = 'pv') AS viewed,
       count(DISTINCT item_id) FILTER (act = 'cart' AND s >= first_view) AS carted,
       count(DISTINCT order_id) FILTER (act = 'create' AND s >= first_view) AS ordered,
       count(DISTINCT order_id) FILTER (act = 'create' AND s >= first_view AND in_time) AS paid
FROM viewed GROUP BY user_id, visit
"""

ALSO_VIEWED_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, seen AS (
  SELECT DISTINCT user_id, item_id, floor(ts_s::HUGEINT / 3600) AS h FROM parsed WHERE behavior = 'pv'
), links AS (
  SELECT a.item_id, b.item_id AS other_id, count(DISTINCT user_id) AS users
  FROM seen a JOIN seen b USING (user_id, h) WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id
)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_id) AS row_num FROM links QUALIFY row_num <= 5
"""

PAGE_PATHS_SQL = f"""
WITH {PARSED_ACCESS_CTE}, moves AS (
  SELECT url AS to_url, ts, lag(url) OVER w AS from_url, lag(ts) OVER w AS from_ts FROM valid WHERE method = 'GET'
  WINDOW w AS (PARTITION BY ip, user_id ORDER BY ts, seq, url)
), counts AS (
  SELECT from_url, to_url, count(*) AS cnt FROM moves WHERE epoch(ts) - epoch(from_ts) <= 1800 GROUP BY from_url, to_url
)
SELECT from_url, to_url, cnt, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share,
       row_number() OVER (PARTITION BY from_url ORDER BY cnt DESC, to_url) AS row_num
FROM counts QUALIFY row_num <= 3
"""
