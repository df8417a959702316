"""Reference SQL (DuckDB dialect) for the replayed streams.

A replay cuts the arrival column into 10 contiguous ranges of equal width,
one micro-batch each.  A row's watermark comes from the rows of earlier
micro-batches only.
"""

from trendlens.plans.behavior_sql import PARSED_BEHAVIOR_CTE
from trendlens.plans.order_sql import PARSED_ORDERS_CTE
from trendlens.plans.pages_sql import PAGE_PAIRS_CTE, PARSED_ACCESS_CTE
from trendlens.plans.text_sql import WORD_COUNT_SQL

HOT_ITEMS_TOPIC_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, cut AS (
  SELECT min(msg_id) AS lo, (max(msg_id) - min(msg_id)) // 10 + 1 AS width FROM behavior_log
), batched AS (
  SELECT p.msg_id, p.item_id, p.behavior, p.ts_s * 1000 AS t, (p.msg_id - cut.lo) // cut.width AS batch
  FROM parsed p, cut
), batch_max AS (
  SELECT batch, max(t) AS bmax FROM batched GROUP BY batch
), prior AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM batch_max
), pairs AS (
  SELECT item_id, (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS window_end_ms, m
  FROM batched JOIN prior USING (batch), generate_series(1, 12) AS g(k)
  WHERE behavior = 'pv'
), c AS (
  SELECT window_end_ms, item_id, count(*) AS cnt FROM pairs
  WHERE m IS NULL OR m < window_end_ms GROUP BY window_end_ms, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM c
)
SELECT window_end_ms, item_id, cnt, row_num FROM r WHERE row_num <= 5
"""

# Micro-batches are the messages of 4 hours of arrival time; the first one with an event at or past a window's end publishes it.
HOT_ITEMS_BY_RESTART_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, batched AS (
  SELECT item_id, behavior, ts_s * 1000 AS t, (CAST(floor(epoch(ingest_ts) / 14400) AS BIGINT) + 1) * 14400 AS b FROM parsed
), batch_max AS (
  SELECT b, max(t) AS bmax FROM batched GROUP BY b
), prior AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM batch_max
), pairs AS (
  SELECT item_id, (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS window_end_ms, m
  FROM batched JOIN prior USING (b), generate_series(1, 12) AS g(k) WHERE behavior = 'pv'
), c AS (
  SELECT window_end_ms, item_id, count(*) AS cnt FROM pairs
  WHERE m IS NULL OR m < window_end_ms GROUP BY window_end_ms, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM c
)
SELECT window_end_ms, item_id, cnt, row_num,
       make_timestamp((SELECT min(b) FROM batch_max WHERE bmax >= window_end_ms) * 1000000) AS restart_point
FROM r WHERE row_num <= 5
"""

# Micro-batches are the messages of 4 hours of arrival time; a window closes in the first one with an event at or past its end.
TOPIC_BATCH_LEDGER_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, batched AS (
  SELECT b.msg_id, p.msg_id IS NOT NULL AS valid, p.behavior, p.ts_s * 1000 AS t,
         (CAST(floor(epoch(b.ingest_ts) / 14400) AS BIGINT) + 1) * 14400 AS b
  FROM behavior_log b LEFT JOIN parsed p ON p.msg_id = b.msg_id
), batch_max AS (
  SELECT b, max(t) AS bmax FROM batched GROUP BY b
), prior AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM batch_max
), pairs AS (
  SELECT msg_id, b, (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS e, m
  FROM batched JOIN prior USING (b), generate_series(1, 12) AS g(k) WHERE behavior = 'pv'
), taken AS (
  SELECT * FROM pairs WHERE m IS NULL OR m < e
), closed AS (
  SELECT (SELECT min(b) FROM batch_max WHERE bmax >= e) AS b, count(*) AS n FROM (SELECT DISTINCT e FROM taken) GROUP BY 1
), late AS (
  SELECT b, count(*) AS n FROM (SELECT DISTINCT msg_id, b FROM pairs WHERE msg_id NOT IN (SELECT msg_id FROM taken)) GROUP BY b
)
SELECT make_timestamp(b * 1000000) AS batch_end, count_if(valid)::BIGINT AS valid, count_if(NOT valid)::BIGINT AS rejected,
       coalesce(any_value(late.n), 0) AS late_views, coalesce(any_value(closed.n), 0) AS windows_closed
FROM batched LEFT JOIN late USING (b) LEFT JOIN closed USING (b) GROUP BY b
"""

# Micro-batches are the messages of an hour of arrival time.  Every window that a batch counts in is ranked anew
# and compared with its ranking after the last batch that counted in it.
HOT_ITEMS_CHANGES_SQL = f"""
WITH {PARSED_BEHAVIOR_CTE}, batched AS (
  SELECT item_id, behavior, ts_s * 1000 AS t, (CAST(floor(epoch(ingest_ts) / 3600) AS BIGINT) + 1) * 3600 AS b FROM parsed
), batch_max AS (
  SELECT b, max(t) AS bmax FROM batched GROUP BY b
), prior AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM batch_max
), pairs AS (
  SELECT b, item_id, (CAST(floor(t / 300000) AS BIGINT) + g.k) * 300000 AS e, m
  FROM batched JOIN prior USING (b), generate_series(1, 12) AS g(k) WHERE behavior = 'pv'
), c AS (
  SELECT b, e, item_id, count(*) AS n FROM pairs WHERE m IS NULL OR m < e GROUP BY b, e, item_id
), revisions AS (
  SELECT b, e, lead(b) OVER (PARTITION BY e ORDER BY b) AS next_b FROM (SELECT DISTINCT b, e FROM c)
), so_far AS (
  SELECT r.b, r.next_b, r.e, c.item_id, sum(c.n)::BIGINT AS cnt FROM revisions r JOIN c ON c.e = r.e AND c.b <= r.b
  GROUP BY r.b, r.next_b, r.e, c.item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY b, e ORDER BY cnt DESC, item_id) AS row_num FROM so_far
), top AS (
  SELECT * FROM ranked WHERE row_num <= 5
), changes AS (
  SELECT b, true AS is_add, item_id, e, cnt, row_num FROM top
  WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.e = top.e AND o.next_b = top.b AND o.item_id = top.item_id
                    AND o.cnt = top.cnt AND o.row_num = top.row_num)
  UNION ALL
  SELECT next_b, false, item_id, e, cnt, row_num FROM top
  WHERE next_b IS NOT NULL AND NOT EXISTS (SELECT 1 FROM top n WHERE n.e = top.e AND n.b = top.next_b
                    AND n.item_id = top.item_id AND n.cnt = top.cnt AND n.row_num = top.row_num)
)
SELECT make_timestamp(b * 1000000) AS batch_end, is_add, item_id, make_timestamp(e * 1000) AS window_end, cnt, row_num
FROM changes
"""

HOT_PAGES_STREAM_SQL = f"""
WITH {PARSED_ACCESS_CTE}, cut AS (
  SELECT min(seq) AS lo, (max(seq) - min(seq)) // 10 + 1 AS width FROM access_log
), batched AS (
  SELECT v.seq, v.url, v.method, epoch_ms(v.ts) AS t, (v.seq - cut.lo) // cut.width AS batch FROM valid v, cut
), batch_max AS (
  SELECT batch, max(t) AS bmax FROM batched GROUP BY batch
), prior AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS w
  FROM batch_max
), pairs AS (
  SELECT url, (CAST(floor(t / 5000) AS BIGINT) + g.k) * 5000 AS e, w
  FROM batched JOIN prior USING (batch), generate_series(1, 120) AS g(k)
  WHERE method = 'GET'
), c AS (
  SELECT e AS window_end_ms, url, count(*) AS cnt FROM pairs WHERE w IS NULL OR w < e - 1 + 60000 GROUP BY e, url
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS row_num FROM c
)
SELECT window_end_ms, url, cnt, row_num FROM r WHERE row_num <= 3
"""

# Revision n of a window counts its on-time requests and its first n late ones; every revision is ranked anew.
HOT_PAGES_REVISIONS_SQL = f"""
WITH {PAGE_PAIRS_CTE}, taken AS (
  SELECT e, url, CASE cls WHEN 'on_time' THEN 0 ELSE row_number() OVER (PARTITION BY e, cls ORDER BY seq) END AS since
  FROM classified WHERE cls <> 'dropped'
), revisions AS (
  SELECT DISTINCT e, since AS revision FROM taken UNION SELECT DISTINCT e, 0 FROM taken
), counts AS (
  SELECT r.e, r.revision, t.url, count(*) AS cnt FROM revisions r JOIN taken t ON t.e = r.e AND t.since <= r.revision
  GROUP BY r.e, r.revision, t.url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e, revision ORDER BY cnt DESC, url) AS row_num FROM counts
), top AS (
  SELECT * FROM ranked WHERE row_num <= 3
)
SELECT e AS window_end_ms, revision, true AS is_add, url, cnt, row_num FROM top
WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.e = top.e AND o.revision = top.revision - 1 AND o.url = top.url
                  AND o.cnt = top.cnt AND o.row_num = top.row_num)
UNION ALL
SELECT top.e, r.revision, false, url, cnt, row_num FROM top JOIN revisions r ON r.e = top.e AND r.revision = top.revision + 1
WHERE NOT EXISTS (SELECT 1 FROM top n WHERE n.e = top.e AND n.revision = r.revision AND n.url = top.url
                  AND n.cnt = top.cnt AND n.row_num = top.row_num)
"""

WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL

APPEND_STREAM_SQL = """
WITH sensor_fields AS (
  SELECT seq, string_split(line, ',') AS f FROM sensor_log
), readings AS (
  SELECT seq, f[1] AS id, len(f) AS n,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS t_txt,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS v_txt
  FROM sensor_fields
)
SELECT seq, id, TRY_CAST(v_txt AS DOUBLE) AS temperature FROM readings
WHERE n >= 3 AND id = 'probe-core-1'
  AND regexp_full_match(t_txt, '[+-]?[0-9]+') AND TRY_CAST(t_txt AS BIGINT) IS NOT NULL
  AND (regexp_full_match(v_txt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') OR v_txt = 'NaN')
  AND TRY_CAST(v_txt AS DOUBLE) IS NOT NULL
"""

# Micro-batches are the order events of an hour of arrival time.  Each deadline is judged at the end of the first one,
# from its own on, by which an event at or past the deadline has arrived.
ORDER_TIMEOUTS_SQL = f"""
WITH {PARSED_ORDERS_CTE}, batched AS (
  SELECT *, (CAST(floor(epoch(recv_ts) / 3600) AS BIGINT) + 1) * 3600 AS b FROM order_events
), clock AS (
  SELECT b, max(max(ts_s)) OVER (ORDER BY b) AS m FROM batched GROUP BY b
), opened AS (
  SELECT order_id, due_s, min(b) AS b FROM batched WHERE event = 'create' AND due_s IS NOT NULL GROUP BY order_id, due_s
), judged AS (
  SELECT o.order_id, o.due_s, min(c.b) AS raised FROM opened o JOIN clock c ON c.b >= o.b AND c.m >= o.due_s
  WHERE NOT EXISTS (SELECT 1 FROM clock e WHERE e.b < o.b AND e.m >= o.due_s) GROUP BY o.order_id, o.due_s
)
SELECT order_id, due_s, make_timestamp(raised * 1000000) AS raised_at FROM judged j
WHERE NOT EXISTS (SELECT 1 FROM batched s WHERE s.order_id = j.order_id AND s.event IN ('pay', 'cancel')
                  AND s.ts_s <= j.due_s AND s.b <= j.raised)
"""
