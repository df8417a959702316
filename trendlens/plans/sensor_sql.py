"""Reference SQL (DuckDB dialect) for the sensor jobs."""

PARSED_SENSOR_CTE = r"""
sensor_fields AS (
  SELECT seq, recv_ts, line, string_split(line, ',') AS f FROM sensor_log
), sensor_trimmed AS (
  SELECT seq, recv_ts, line, len(f) AS n, f[1] AS id,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS t_txt,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS v_txt
  FROM sensor_fields
), readings AS (
  SELECT seq, recv_ts, id,
         CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS ts_s,
         CASE WHEN regexp_full_match(v_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR v_txt = 'NaN'
              THEN TRY_CAST(v_txt AS DOUBLE) END AS temperature,
         n, line
  FROM sensor_trimmed
), valid AS (
  SELECT seq, recv_ts, id, ts_s, temperature FROM readings
  WHERE line IS NOT NULL AND n >= 3 AND ts_s IS NOT NULL AND temperature IS NOT NULL
)"""

PARSE_SENSOR_READING_SQL = f"WITH {PARSED_SENSOR_CTE} SELECT * FROM valid"

SENSOR_SELECT_SQL = f"WITH {PARSED_SENSOR_CTE} SELECT id, temperature FROM valid WHERE id = 'probe-core-1'"

WINDOW_TUMBLING_SQL = f"""
WITH {PARSED_SENSOR_CTE}, w AS (
  SELECT id, temperature, CAST(floor(ts_s / 15) AS BIGINT) * 15 AS s FROM valid
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 15) * 1000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM w GROUP BY id, s
"""

WINDOW_SLIDING_SQL = f"""
WITH {PARSED_SENSOR_CTE}, w AS (
  SELECT id, temperature, (CAST(floor(ts_s / 10) AS BIGINT) - g.j) * 10 AS s, ts_s FROM valid, generate_series(0, 1) AS g(j)
)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 15) * 1000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM w WHERE ts_s < s + 15 GROUP BY id, s
"""

WINDOW_PROCESSING_TIME_SQL = f"""
WITH {PARSED_SENSOR_CTE}, w AS (
  SELECT id, temperature, CAST(floor(epoch_us(recv_ts) / 15000000) AS BIGINT) * 15000000 AS s FROM valid
)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM w GROUP BY id, s
"""

WINDOW_SESSION_SQL = f"""
WITH {PARSED_SENSOR_CTE}, marked AS (
  SELECT id, ts_s, temperature,
         CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY id ORDER BY ts_s) <= 15 THEN 0 ELSE 1 END AS starts
  FROM valid
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ts_s, starts DESC ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT id, make_timestamp(min(ts_s) * 1000000) AS session_start, make_timestamp((max(ts_s) + 15) * 1000000) AS session_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM numbered GROUP BY id, session_no
"""

WINDOW_COUNT_SQL = f"""
WITH {PARSED_SENSOR_CTE}, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS group_no FROM valid
)
SELECT id, group_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS cnt,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM numbered GROUP BY id, group_no HAVING count(*) = 5
"""

# Temperature as the JVM prints a double, for the values that occur: NaN, one-digit exponents, plain decimals.
TEMPERATURE_TEXT = """CASE WHEN isnan(temperature) THEN 'NaN'
            WHEN abs(temperature) >= 1e7 OR (abs(temperature) < 1e-3 AND temperature <> 0)
              THEN replace(replace(printf('%.1E', temperature), 'E+0', 'E'), 'E+', 'E')
            WHEN temperature = floor(temperature) THEN CAST(CAST(temperature AS BIGINT) AS VARCHAR) || '.0'
            ELSE CAST(temperature AS VARCHAR) END"""

SINK_SEARCH_INDEX_SQL = f"""
WITH {PARSED_SENSOR_CTE}
SELECT seq, 'reading-' || seq AS doc_id, 'sensor' AS index_name, id, CAST(ts_s AS VARCHAR) AS timestamps,
       {TEMPERATURE_TEXT} AS temps
FROM valid
"""

SINK_HASH_STORE_SQL = f"""
WITH {PARSED_SENSOR_CTE}, latest AS (
  SELECT id, arg_max(temperature, seq) AS temperature FROM valid GROUP BY id
)
SELECT 'sens_temps' AS hash, id AS field, {TEMPERATURE_TEXT} AS value FROM latest
"""
