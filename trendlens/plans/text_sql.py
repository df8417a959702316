"""Reference SQL (DuckDB dialect) for the text jobs."""

TOKENS_CTE = r"""
split_lines AS (
  SELECT line_id, CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines WHERE line IS NOT NULL
), tokens AS (
  SELECT line_id, CAST(g.i - 1 AS INTEGER) AS pos, toks[g.i] AS token
  FROM split_lines, generate_series(1, len(toks)) AS g(i)
)"""

TOKENIZE_LINES_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, token FROM tokens"

WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT token AS word, count(*) AS cnt FROM tokens GROUP BY token"

SINK_CONSOLE_SQL = f"""
WITH {TOKENS_CTE}
SELECT '(' || token || ',' || count(*) || ')' AS line FROM tokens GROUP BY token
"""

WORD_COUNT_DOCUMENTS_SQL = r"""
WITH doc_lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
), toks AS (
  SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM doc_lines
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word
"""

SIDE_FILE_TABLE_SQL = "SELECT line_no, line FROM side_lines"

SIDE_FILE_ENRICH_SQL = """
WITH p AS (SELECT '[' || string_agg(coalesce(line, ''), ', ' ORDER BY line_no) || ']' AS prefix FROM side_lines)
SELECT line_id, prefix || '：' || line AS enriched FROM text_lines, p
"""

SINK_TOPIC_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, line AS value FROM behavior_log"
