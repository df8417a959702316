"""Reference SQL (DuckDB dialect) for the access-log jobs.

Brute force over the raw ``access_log`` table: each GET request is paired
with each of its 120 windows and every pair is classified by the watermark
of the request, a running maximum over ``seq``.
"""

PARSED_ACCESS_CTE = r"""
log_fields AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM access_log
), parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         f[6] AS method, f[7] AS url, len(f) AS n
  FROM log_fields
), valid AS (
  SELECT seq, ip, user_id, ts, method, url FROM parsed WHERE n >= 7 AND ts IS NOT NULL
), timed AS (
  SELECT *, epoch_ms(ts) AS t,
         max(epoch_ms(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS w
  FROM valid
)"""

PAGE_PAIRS_CTE = f"""{PARSED_ACCESS_CTE}, pairs AS (
  SELECT seq, url, t, w, (CAST(floor(t / 5000) AS BIGINT) + g.k) * 5000 AS e
  FROM timed, generate_series(1, 120) AS g(k)
  WHERE method = 'GET'
), classified AS (
  SELECT *, CASE WHEN w IS NULL OR w < e - 1 THEN 'on_time'
                 WHEN w < e - 1 + 60000 THEN 'late' ELSE 'dropped' END AS cls
  FROM pairs
)"""

PARSE_ACCESS_LOG_SQL = f"WITH {PARSED_ACCESS_CTE} SELECT * FROM valid"

ACCESS_LOG_REJECTS_SQL = f"""
WITH {PARSED_ACCESS_CTE}
SELECT a.seq, a.line, 'rejected' AS reason FROM access_log a ANTI JOIN valid v ON a.seq = v.seq
"""

FILTER_GET_REQUESTS_SQL = f"WITH {PARSED_ACCESS_CTE} SELECT * FROM valid WHERE method = 'GET'"

PAGE_WINDOW_COUNTS_SQL = f"""
WITH {PAGE_PAIRS_CTE}
SELECT e AS window_end_ms, url, count(*) AS cnt FROM pairs GROUP BY e, url
"""

ACCEPTED_PAGE_COUNTS_SQL = f"""
WITH {PAGE_PAIRS_CTE}
SELECT e AS window_end_ms, url, count(*) AS cnt FROM classified WHERE cls <> 'dropped' GROUP BY e, url
"""

HOT_PAGES_SQL = f"""
WITH {PAGE_PAIRS_CTE}, c AS (
  SELECT e AS window_end_ms, url, count(*) AS cnt FROM classified WHERE cls <> 'dropped' GROUP BY e, url
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS row_num FROM c
)
SELECT window_end_ms, url, cnt, row_num FROM r WHERE row_num <= 3
"""

ALLOWED_LATENESS_SQL = f"""
WITH {PAGE_PAIRS_CTE}
SELECT seq, CAST(count(*) FILTER (WHERE cls = 'on_time') AS INTEGER) AS on_time,
       CAST(count(*) FILTER (WHERE cls = 'late') AS INTEGER) AS late,
       CAST(count(*) FILTER (WHERE cls = 'dropped') AS INTEGER) AS dropped
FROM classified GROUP BY seq
"""

LATE_SIDE_OUTPUT_SQL = f"""
WITH {PARSED_ACCESS_CTE}
SELECT seq, ip, user_id, ts, method, url FROM timed
WHERE method = 'GET' AND w IS NOT NULL AND w >= (CAST(floor(t / 5000) AS BIGINT) + 120) * 5000 - 1 + 60000
"""

WATERMARK_BOUNDED_SQL = f"WITH {PARSED_ACCESS_CTE} SELECT seq, t AS event_ms, w AS watermark_ms FROM timed"

RANKING_REPORT_PAGES_SQL = f"""
WITH h AS ({HOT_PAGES_SQL})
SELECT window_end_ms,
       '窗口结束时间：' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || row_num || ': ' || chr(9) || '页面URL = ' || url || chr(9) || '热门度 = ' || cnt || chr(10),
                     '' ORDER BY row_num)
       || chr(10) || repeat('=', 34) || chr(10) || chr(10) AS report
FROM h GROUP BY window_end_ms
"""

# The access log derived from the shared event table (30 days into 2 hours, some rows delayed).
HOT_PAGES_EVENTS_SQL = r"""
WITH base AS (
  SELECT event_id AS seq, ts, event_type, value,
         TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS k,
         epoch_us(ts) // 1000000 AS s
  FROM events
  WHERE ts IS NOT NULL AND json_type(TRY_CAST(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT')
), log AS (
  SELECT seq, ts, event_type, value,
         1000 * (1704067200 + CAST(floor((s - 1704067200) / 360) AS BIGINT)
                 - CASE seq % 50 WHEN 7 THEN 900 WHEN 17 THEN 120 WHEN 27 THEN 30 ELSE 0 END) AS t,
         CASE WHEN event_type IN ('view', 'click') THEN 'GET' ELSE 'POST' END AS method,
         '/page/' || k AS url
  FROM base
), timed AS (
  SELECT *, max(t) OVER (ORDER BY seq, ts, event_type, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS w
  FROM log
), pairs AS (
  SELECT url, w, (CAST(floor(t / 5000) AS BIGINT) + g.k) * 5000 AS e
  FROM timed, generate_series(1, 120) AS g(k) WHERE method = 'GET'
), c AS (
  SELECT e AS window_end_ms, url, count(*) AS cnt FROM pairs
  WHERE w IS NULL OR w < e - 1 + 60000 GROUP BY e, url
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS row_num FROM c
)
SELECT window_end_ms, url, cnt, row_num FROM r WHERE row_num <= 3
"""
