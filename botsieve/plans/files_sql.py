"""Reference SQL (DuckDB dialect) for the log-file jobs, used to test them."""

from botsieve.plans.topic_sql import event_columns, status_case

# A line cleaned by position: one leading '[' dropped, then one trailing ',' or ']' of the
# original line dropped.
CLEANED = """CASE WHEN right(value, 1) IN (',', ']')
                   AND length(CASE WHEN left(value, 1) = '[' THEN substr(value, 2) ELSE value END) > 0
              THEN left(CASE WHEN left(value, 1) = '[' THEN substr(value, 2) ELSE value END,
                        length(CASE WHEN left(value, 1) = '[' THEN substr(value, 2) ELSE value END) - 1)
              ELSE CASE WHEN left(value, 1) = '[' THEN substr(value, 2) ELSE value END END"""

# Lines of each file name's earliest landing, repeated rows once.
FIRST_LANDING_CTE = """
first AS (SELECT file_name, min(landed_at) AS first_landed_at, count(DISTINCT landed_at) AS landings
          FROM log_lines GROUP BY file_name),
fl AS (
  SELECT DISTINCT l.file_name, l.line_no, l.value, l.landed_at, f.landings, f.first_landed_at
  FROM log_lines l JOIN first f ON l.file_name = f.file_name AND l.landed_at = f.first_landed_at
)
"""

CLEAN_LOG_LINES_SQL = f"""
SELECT file_name, line_no, landed_at, {CLEANED} AS value FROM log_lines
"""

TOPIC_RECORDS_SQL = f"""
SELECT file_name, line_no, landed_at, 'bot-logs' AS topic, CAST(NULL AS BLOB) AS msg_key,
       encode({CLEANED}) AS value
FROM log_lines
"""

INGEST_LOG_FILES_SQL = "WITH " + FIRST_LANDING_CTE + f"""
SELECT file_name, line_no, 'bot-logs' AS topic, CAST(NULL AS BLOB) AS msg_key,
       encode({CLEANED}) AS value
FROM fl
"""

INGESTED_LINES_SQL = "WITH " + FIRST_LANDING_CTE + """
SELECT file_name, line_no, value, landed_at FROM fl
"""

PARSED_LINES_CTE = FIRST_LANDING_CTE + f""",
cl AS (SELECT *, {CLEANED} AS text FROM fl),
pl AS (SELECT *, {status_case("text")} AS status FROM cl)
"""

FILE_INGEST_AUDIT_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, landings, first_landed_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'empty') AS empty_lines,
       count(*) FILTER (WHERE status = 'valid') AS valid_lines,
       count(*) FILTER (WHERE status IN ('blank', 'invalid')) AS invalid_lines,
       (make_timestamp(1000000 * (min(CASE WHEN status = 'valid' THEN CAST(json_extract_string(text, '$.unix_time') AS BIGINT) END))) AT TIME ZONE 'UTC') AS min_event_time,
       (make_timestamp(1000000 * (max(CASE WHEN status = 'valid' THEN CAST(json_extract_string(text, '$.unix_time') AS BIGINT) END))) AT TIME ZONE 'UTC') AS max_event_time
FROM pl GROUP BY file_name, landings, first_landed_at
"""

BACKFILL_WINDOW_STATS_SQL = "WITH " + PARSED_LINES_CTE + f""",
ev AS (SELECT {event_columns("text")} FROM pl WHERE status = 'valid'),
w AS (
  SELECT ip, unix_time - ((unix_time % 10) + 10) % 10 AS ws, count(*) AS event_count,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
         list_sort(list_distinct(list(category_id))) AS categories
  FROM ev GROUP BY 1, 2
)
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(1000000 * (ws + 10)) AT TIME ZONE 'UTC') AS window_end, event_count,
       click_count, event_count - click_count AS view_count, categories,
       event_count > 10 OR event_count - click_count = 0
         OR coalesce(click_count // nullif(event_count - click_count, 0) > 3, false)
         OR len(categories) > 10 AS is_bot,
       (DATE '1970-01-01' + CAST((ws - ((ws % 86400) + 86400) % 86400) // 86400 AS INTEGER)) AS event_date
FROM w
"""
