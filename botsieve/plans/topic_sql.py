"""Reference SQL (DuckDB dialect) for the topic reports, used to test them.

Tables are views named after the stored tables. Times are compared as instants; window
starts are computed on epoch seconds so no time zone enters.
"""

# Valid events: one JSON object whose unix_time and category_id are integers within
# signed 64 bits and whose ip and type are strings.
def status_case(v: str) -> str:
    """SQL CASE giving 'empty', 'blank', 'invalid' or 'valid' for the text column ``v``."""
    return f"""CASE WHEN {v} IS NULL OR length({v}) = 0 THEN 'empty'
                 WHEN regexp_full_match({v}, '[ \\t\\r\\n]+') THEN 'blank'
                 WHEN NOT json_valid({v}) THEN 'invalid'
                 WHEN json_type({v}) <> 'OBJECT' THEN 'invalid'
                 WHEN coalesce(json_type({v}, '$.unix_time') IN ('BIGINT', 'UBIGINT'), false)
                  AND coalesce(json_type({v}, '$.category_id') IN ('BIGINT', 'UBIGINT'), false)
                  AND coalesce(json_type({v}, '$.ip') = 'VARCHAR', false)
                  AND coalesce(json_type({v}, '$.type') = 'VARCHAR', false)
                  AND try_cast(json_extract_string({v}, '$.unix_time') AS BIGINT) IS NOT NULL
                  AND try_cast(json_extract_string({v}, '$.category_id') AS BIGINT) IS NOT NULL
                 THEN 'valid' ELSE 'invalid' END"""


def event_columns(v: str) -> str:
    """SQL select list of the typed members of a valid event in text column ``v``."""
    return f"""CAST(json_extract_string({v}, '$.unix_time') AS BIGINT) AS unix_time,
         CAST(json_extract_string({v}, '$.category_id') AS BIGINT) AS category_id,
         json_extract_string({v}, '$.ip') AS ip,
         json_extract_string({v}, '$.type') AS "type",
         (make_timestamp(1000000 * (CAST(json_extract_string({v}, '$.unix_time') AS BIGINT))) AT TIME ZONE 'UTC') AS event_time"""


VALID_EVENTS_CTE = f"""
m AS (
  SELECT "partition", "offset", arrival_ts, decode(value) AS v FROM log_messages
),
checked AS (
  SELECT *, {status_case("v")} AS status
  FROM m
),
ev AS (
  SELECT "partition", "offset", arrival_ts,
         {event_columns("v")}
  FROM checked WHERE status = 'valid'
)
"""

# Per (ip, 10 s event window) counters and exact distinct categories.
EVENT_WINDOWS_CTE = VALID_EVENTS_CTE + """,
ew AS (
  SELECT ip, unix_time - ((unix_time % 10) + 10) % 10 AS ws,
         count(*) AS event_count,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
         list_sort(list_distinct(list(category_id))) AS categories
  FROM ev GROUP BY 1, 2
),
jw AS (
  SELECT *, event_count - click_count AS view_count, CAST(len(categories) AS BIGINT) AS category_count,
         event_count > 10 AS r_events,
         (event_count - click_count) = 0
           OR coalesce(click_count // nullif(event_count - click_count, 0) > 3, false) AS r_click_view,
         len(categories) > 10 AS r_categories
  FROM ew
)
"""

IP_COUNTERS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT ip, count(*) AS event_count,
       CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
       CAST(sum(CASE WHEN "type" = 'click' THEN 0 ELSE 1 END) AS BIGINT) AS view_count
FROM ev GROUP BY ip
"""

CATEGORY_SETS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT ip, (DATE '1970-01-01' + CAST((unix_time - ((unix_time % 86400) + 86400) % 86400) // 86400 AS INTEGER)) AS event_date,
       list_sort(list_distinct(list(category_id))) AS categories,
       CAST(count(DISTINCT category_id) AS BIGINT) AS category_count
FROM ev GROUP BY 1, 2
"""

CATEGORY_SETS_CAPPED_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, categories[1:11] AS categories,
       CAST(len(categories[1:11]) AS BIGINT) AS category_count, len(categories) > 10 AS over_limit
FROM ew
"""

EVENT_WINDOW_STATS_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(1000000 * (ws + 10)) AT TIME ZONE 'UTC') AS window_end,
       event_count, click_count, view_count, categories
FROM jw
"""

ARRIVAL_WINDOWS_CTE = VALID_EVENTS_CTE + """,
aw AS (
  SELECT ip, epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 10000000) + 10000000) % 10000000 AS ws_us,
         count(*) AS event_count,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
         list_sort(list_distinct(list(category_id))) AS categories
  FROM ev GROUP BY 1, 2
)
"""

ARRIVAL_WINDOW_STATS_SQL = "WITH " + ARRIVAL_WINDOWS_CTE + """
SELECT ip, make_timestamp(ws_us) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws_us + 10000000) AT TIME ZONE 'UTC' AS window_end,
       event_count, click_count, event_count - click_count AS view_count, categories
FROM aw
"""

ARRIVAL_TIME_VERDICTS_SQL = "WITH " + ARRIVAL_WINDOWS_CTE + """
SELECT ip, make_timestamp(ws_us) AT TIME ZONE 'UTC' AS window_start, event_count, click_count,
       event_count - click_count AS view_count, categories[1:11] AS categories,
       event_count > 10 OR (event_count - click_count) = 0
         OR coalesce(click_count // nullif(event_count - click_count, 0) > 3, false)
         OR len(categories[1:11]) > 10 AS is_bot
FROM aw
"""

DETECT_BOTS_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, event_count, click_count, view_count, category_count
FROM jw WHERE r_events OR r_click_view OR r_categories
"""

CLASSIFY_EVENTS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT "partition", "offset", ip, "type",
       CAST(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END AS BIGINT) AS click_count,
       CAST(CASE WHEN "type" = 'click' THEN 0 ELSE 1 END AS BIGINT) AS view_count
FROM ev
"""

EVENT_TIME_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT "partition", "offset", unix_time, event_time FROM ev
"""

PARSE_EVENTS_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT "partition", "offset", arrival_ts, unix_time, category_id, ip, "type", event_time FROM ev
"""

DROP_EMPTY_MESSAGES_SQL = """
SELECT "partition", "offset", decode(value) AS value FROM log_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
"""

TOPIC_DECODE_SQL = """
SELECT "partition", "offset", arrival_ts, decode(value) AS value FROM log_messages
"""

MESSAGE_QUALITY_BY_PARTITION_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM checked GROUP BY 1
"""

DAILY_BOT_VERDICTS_SQL = "WITH " + VALID_EVENTS_CTE + """,
d AS (
  SELECT ip, unix_time - ((unix_time % 86400) + 86400) % 86400 AS ds, count(*) AS event_count,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
         count(DISTINCT category_id) AS category_count
  FROM ev GROUP BY 1, 2
)
SELECT ip, (make_timestamp(1000000 * (ds)) AT TIME ZONE 'UTC') AS day_start, event_count, click_count,
       event_count - click_count AS view_count, category_count,
       event_count > 5 OR event_count - click_count = 0
         OR coalesce(click_count // nullif(event_count - click_count, 0) > 1, false)
         OR category_count > 4 AS is_bot
FROM d
"""

BOT_WINDOWS_PER_IP_SQL = "WITH " + EVENT_WINDOWS_CTE + """,
j AS (SELECT *, r_events OR r_click_view OR r_categories AS is_bot FROM jw)
SELECT ip, count(*) AS windows, count(*) FILTER (WHERE is_bot) AS bot_windows,
       (make_timestamp(1000000 * (min(ws) FILTER (WHERE is_bot))) AT TIME ZONE 'UTC') AS first_bot_window,
       (make_timestamp(1000000 * (max(ws) FILTER (WHERE is_bot))) AT TIME ZONE 'UTC') AS last_bot_window
FROM j GROUP BY ip HAVING count(*) FILTER (WHERE is_bot) > 0
"""

RULE_HIT_SUMMARY_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT (make_timestamp(1000000 * (ws - ((ws % 3600) + 3600) % 3600)) AT TIME ZONE 'UTC') AS hour_start, count(*) AS windows,
       count(*) FILTER (WHERE r_events OR r_click_view OR r_categories) AS bot_windows,
       count(*) FILTER (WHERE r_events) AS event_rule,
       count(*) FILTER (WHERE r_click_view) AS click_view_rule,
       count(*) FILTER (WHERE r_categories) AS category_rule
FROM jw GROUP BY 1
"""

CLOCK_VERDICT_DIFF_SQL = "WITH " + ARRIVAL_WINDOWS_CTE + """,
ewin AS (
  SELECT ip, (unix_time - ((unix_time % 10) + 10) % 10) * 1000000 AS ws_us, count(*) AS n,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS c,
         count(DISTINCT category_id) AS k
  FROM ev GROUP BY 1, 2
),
awin AS (
  SELECT ip, ws_us, event_count AS n, click_count AS c, len(categories) AS k FROM aw
),
e2 AS (SELECT ip, ws_us, n, n > 10 OR n - c = 0 OR coalesce(c // nullif(n - c, 0) > 3, false) OR k > 10 AS bot FROM ewin),
a2 AS (SELECT ip, ws_us, n, n > 10 OR n - c = 0 OR coalesce(c // nullif(n - c, 0) > 3, false) OR k > 10 AS bot FROM awin)
SELECT coalesce(e2.ip, a2.ip) AS ip,
       make_timestamp(coalesce(e2.ws_us, a2.ws_us)) AT TIME ZONE 'UTC' AS window_start,
       coalesce(e2.n, 0) AS events_by_event_time, coalesce(a2.n, 0) AS events_by_arrival,
       coalesce(e2.bot, false) AS bot_by_event_time, coalesce(a2.bot, false) AS bot_by_arrival
FROM e2 FULL OUTER JOIN a2 ON e2.ip = a2.ip AND e2.ws_us = a2.ws_us
WHERE coalesce(e2.bot, false) <> coalesce(a2.bot, false)
"""

STATISTICS_REGISTRY_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT 'stat_' || ip AS key, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start,
       printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
              ip, event_count, click_count, view_count, category_count) AS value,
       (make_timestamp(1000000 * (ws + 20)) AT TIME ZONE 'UTC') AS written_at, (make_timestamp(1000000 * (ws + 620)) AT TIME ZONE 'UTC') AS expires_at
FROM jw
"""

BOT_REGISTRY_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT 'bot_' || ip AS key, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start,
       printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
              ip, event_count, click_count, view_count, category_count) AS value,
       (make_timestamp(1000000 * (ws + 20)) AT TIME ZONE 'UTC') AS written_at, (make_timestamp(1000000 * (ws + 620)) AT TIME ZONE 'UTC') AS expires_at
FROM jw WHERE r_events OR r_click_view OR r_categories
"""

# Emitted windows: those ending at or before the greatest event time minus 10 s.
EMITTED_WINDOWS_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(1000000 * (ws + 10)) AT TIME ZONE 'UTC') AS window_end,
       event_count, click_count, view_count, categories
FROM jw WHERE ws + 10 <= (SELECT max(unix_time) FROM ev) - 10
"""

EVENT_TIME_BOT_WINDOWS_SQL = "WITH " + EVENT_WINDOWS_CTE + """
SELECT ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(1000000 * (ws + 10)) AT TIME ZONE 'UTC') AS window_end,
       event_count, click_count, view_count, categories,
       r_events OR r_click_view OR r_categories AS is_bot
FROM jw WHERE ws + 10 <= (SELECT max(unix_time) FROM ev) - 10
"""

FANOUT_REGISTRY_WRITES_SQL = "WITH " + EVENT_WINDOWS_CTE + """,
emitted AS (
  SELECT *, printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
                   ip, event_count, click_count, view_count, category_count) AS value,
         r_events OR r_click_view OR r_categories AS is_bot
  FROM jw WHERE ws + 10 <= (SELECT max(unix_time) FROM ev) - 10
)
SELECT 'statistics' AS sink, 'stat_' || ip AS key, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, value,
       (make_timestamp(1000000 * (ws + 20)) AT TIME ZONE 'UTC') AS written_at, (make_timestamp(1000000 * (ws + 620)) AT TIME ZONE 'UTC') AS expires_at FROM emitted
UNION ALL
SELECT 'bots' AS sink, 'bot_' || ip AS key, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, value,
       (make_timestamp(1000000 * (ws + 20)) AT TIME ZONE 'UTC') AS written_at, (make_timestamp(1000000 * (ws + 620)) AT TIME ZONE 'UTC') AS expires_at
FROM emitted WHERE is_bot
"""

ARRIVAL_TIME_BOT_SETS_SQL = "WITH " + ARRIVAL_WINDOWS_CTE + """,
lines AS (
  SELECT printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
                ip, event_count, click_count, event_count - click_count,
                len(categories[1:11])) AS member,
         event_count > 10 OR (event_count - click_count) = 0
           OR coalesce(click_count // nullif(event_count - click_count, 0) > 3, false)
           OR len(categories[1:11]) > 10 AS is_bot
  FROM aw
)
SELECT DISTINCT 'statistics' AS set_name, member FROM lines
UNION
SELECT DISTINCT 'bots' AS set_name, member FROM lines WHERE is_bot
"""

CUSTOM_RULES_SQL = "WITH " + VALID_EVENTS_CTE + """,
lengths AS (SELECT DISTINCT window_s FROM detector_profiles),
w AS (
  SELECT l.window_s, ip, unix_time - ((unix_time % l.window_s) + l.window_s) % l.window_s AS ws,
         count(*) AS event_count,
         CAST(sum(CASE WHEN "type" = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
         count(DISTINCT category_id) AS category_count
  FROM ev, lengths l GROUP BY 1, 2, 3
),
f AS (
  SELECT p.profile, w.ip, w.ws, w.window_s, w.event_count, w.click_count,
         w.event_count - w.click_count AS view_count, w.category_count,
         list_filter([
           CASE WHEN list_contains(p.rules, 'events') AND w.event_count > p.event_limit THEN 'events' END,
           CASE WHEN list_contains(p.rules, 'click_view') AND (w.event_count - w.click_count = 0
                  OR coalesce(w.click_count // nullif(w.event_count - w.click_count, 0) > p.click_view_limit, false))
                THEN 'click_view' END,
           CASE WHEN list_contains(p.rules, 'categories') AND w.category_count > p.category_limit
                THEN 'categories' END], lambda x: x IS NOT NULL) AS rules_fired
  FROM w JOIN detector_profiles p ON p.window_s = w.window_s
)
SELECT profile, ip, (make_timestamp(1000000 * (ws)) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(1000000 * (ws + window_s)) AT TIME ZONE 'UTC') AS window_end,
       event_count, click_count, view_count, category_count, rules_fired
FROM f WHERE len(rules_fired) > 0
"""

STREAM_LATE_DATA_SQL = "WITH " + VALID_EVENTS_CTE + """,
wm AS (
  SELECT unix_time, epoch_us(event_time) AS et_us,
         max(epoch_us(event_time)) OVER (ORDER BY epoch_us(arrival_ts)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS mark_us
  FROM ev
)
SELECT (make_timestamp(1000000 * (unix_time - ((unix_time % 10) + 10) % 10)) AT TIME ZONE 'UTC') AS window_start, count(*) AS events,
       count(*) FILTER (WHERE et_us < mark_us) AS late_events,
       max((mark_us - et_us) / 1000000.0) FILTER (WHERE et_us < mark_us) AS max_lateness_s
FROM wm GROUP BY 1 HAVING count(*) FILTER (WHERE et_us < mark_us) > 0
"""

LIVE_BOT_SETS_SQL = "WITH " + ARRIVAL_WINDOWS_CTE + """,
lines AS (
  SELECT ws_us // 1000000 + 10 AS t,
         printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
                ip, event_count, click_count, event_count - click_count,
                len(categories[1:11])) AS member,
         event_count > 10 OR (event_count - click_count) = 0
           OR coalesce(click_count // nullif(event_count - click_count, 0) > 3, false)
           OR len(categories[1:11]) > 10 AS is_bot
  FROM aw
),
writes AS (
  SELECT 'statistics' AS set_name, t, member FROM lines
  UNION ALL SELECT 'bots', t, member FROM lines WHERE is_bot
),
marked AS (
  SELECT set_name, t, CASE WHEN t < lag(t) OVER (PARTITION BY set_name ORDER BY t) + 600 THEN 0 ELSE 1 END AS starts
  FROM (SELECT DISTINCT set_name, t FROM writes)
),
lives AS (SELECT set_name, t, sum(starts) OVER (PARTITION BY set_name ORDER BY t) AS life FROM marked),
spans AS (SELECT set_name, life, min(t) AS first_t, max(t) + 600 AS end_t FROM lives GROUP BY 1, 2)
SELECT DISTINCT set_name, make_timestamp(CAST(1000000 * first_t AS BIGINT)) AT TIME ZONE 'UTC' AS life_started_at, member,
       make_timestamp(CAST(1000000 * end_t AS BIGINT)) AT TIME ZONE 'UTC' AS expires_at,
       end_t > (SELECT max(t) FROM writes) AS live
FROM writes JOIN lives USING (set_name, t) JOIN spans USING (set_name, life)
"""

LATE_ROWS_BY_BATCH_SQL = "WITH " + VALID_EVENTS_CTE + """,
hours AS (SELECT DISTINCT epoch_us(arrival_ts) // 3600000000 AS h FROM checked),
timed AS (SELECT epoch_us(arrival_ts) // 3600000000 AS h, unix_time AS t FROM ev),
latest AS (SELECT h, max(t) AS t FROM hours LEFT JOIN timed USING (h) GROUP BY h),
marks AS (SELECT h, max(t) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS mark FROM latest)
SELECT make_timestamp(h * 3600000000) AT TIME ZONE 'UTC' AS batch_start,
       make_timestamp(mark * 1000000) AT TIME ZONE 'UTC' AS watermark, count(t) AS events,
       count(CASE WHEN t - ((t % 10) + 10) % 10 + 10 <= mark THEN 1 END) AS dropped_events
FROM marks LEFT JOIN timed USING (h) GROUP BY h, mark
"""
