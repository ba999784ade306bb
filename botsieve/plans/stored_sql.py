"""Reference SQL (DuckDB dialect) for the stored-statistics reports, used to test them."""

# Distinct stored rows merged per (ip, window_start): counters add, categories unite.
MERGED_WINDOWS_CTE = """
d AS (SELECT DISTINCT * FROM window_stats),
mw AS (
  SELECT ip, window_start, max(window_end) AS window_end,
         CAST(sum(event_count) AS BIGINT) AS event_count,
         CAST(sum(click_count) AS BIGINT) AS click_count,
         CAST(sum(view_count) AS BIGINT) AS view_count,
         list_sort(list_distinct(flatten(list(coalesce(categories, []::BIGINT[]))))) AS categories,
         max(batch_id) AS last_batch_id, count(*) AS partials
  FROM d GROUP BY ip, window_start
),
j AS (
  SELECT *, CAST(len(categories) AS BIGINT) AS category_count,
         printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
                ip, event_count, click_count, view_count, len(categories)) AS line,
         event_count > 10 AS r_events,
         view_count = 0 OR coalesce(click_count // nullif(view_count, 0) > 3, false) AS r_click_view,
         len(categories) > 10 AS r_categories
  FROM mw
)
"""

MERGE_WINDOW_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM window_stats)
SELECT ip, (make_timestamp(1000000 * (epoch(window_start)::BIGINT - ((epoch(window_start)::BIGINT % 3600) + 3600) % 3600)) AT TIME ZONE 'UTC') AS hour_start,
       CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(sum(click_count) AS BIGINT) AS click_count,
       CAST(sum(view_count) AS BIGINT) AS view_count,
       list_sort(list_distinct(flatten(list(coalesce(categories, []::BIGINT[]))))) AS categories,
       count(*) AS partials
FROM d GROUP BY 1, 2
"""

COMPACT_WINDOW_STATS_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, window_end, event_count, click_count, view_count, categories, last_batch_id
FROM mw
"""

SUMMARY_LINES_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, line FROM j
"""

REGISTRY_KEYS_SQL = """
SELECT DISTINCT ip, 'stat_' || ip AS stat_key, 'bot_' || ip AS bot_key FROM window_stats
"""

STATISTICS_SET_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT DISTINCT 'statistics' AS set_name, line AS member FROM j
"""

BOTS_SET_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT DISTINCT 'bots' AS set_name, line AS member FROM j
WHERE r_events OR r_click_view OR r_categories
"""

RULE_EVENT_RATE_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, event_count FROM j WHERE r_events
"""

RULE_CLICK_VIEW_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, click_count, view_count FROM j WHERE r_click_view
"""

RULE_CATEGORIES_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, category_count FROM j WHERE r_categories
"""

STORED_WINDOW_BOTS_SQL = "WITH " + MERGED_WINDOWS_CTE + """
SELECT ip, window_start, event_count, click_count, view_count, category_count,
       list_filter([CASE WHEN r_events THEN 'events' END,
                    CASE WHEN r_click_view THEN 'click_view' END,
                    CASE WHEN r_categories THEN 'categories' END], lambda x: x IS NOT NULL) AS rules_fired
FROM j WHERE r_events OR r_click_view OR r_categories
"""
