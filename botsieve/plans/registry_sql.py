"""Reference SQL (DuckDB dialect) for the registry reports, used to test them.

Set-if-absent is written as the fold it is: a recursive walk through each key's writes
in order, carrying the expiry of the last accepted write.
"""

from botsieve.plans.topic_sql import VALID_EVENTS_CTE

FIRST_WINS_CTE = """
w AS (
  SELECT write_id, key, value, written_at, ttl_s, epoch_us(written_at) AS t_us,
         row_number() OVER (PARTITION BY key ORDER BY written_at, write_id) AS rn
  FROM registry_writes
),
fold(key, rn, accepted, live_until_us) AS (
  SELECT key, rn, true, t_us + ttl_s * 1000000 FROM w WHERE rn = 1
  UNION ALL
  SELECT w.key, w.rn, w.t_us >= f.live_until_us,
         CASE WHEN w.t_us >= f.live_until_us THEN w.t_us + w.ttl_s * 1000000 ELSE f.live_until_us END
  FROM fold f JOIN w ON w.key = f.key AND w.rn = f.rn + 1
),
resolved AS (
  SELECT w.write_id, w.key, w.value, w.written_at, w.t_us, w.ttl_s, f.accepted,
         CASE WHEN f.accepted THEN make_timestamp(w.t_us + w.ttl_s * 1000000) AT TIME ZONE 'UTC' END AS expires_at
  FROM w JOIN fold f ON w.key = f.key AND w.rn = f.rn
)
"""

REGISTRY_FIRST_WINS_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + """
SELECT write_id, key, value, written_at, accepted, expires_at FROM resolved
"""

AS_OF = "TIMESTAMPTZ '2024-03-05 12:00:00+00'"

REGISTRY_LOOKUP_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + f"""
SELECT key, value, written_at, expires_at FROM resolved
WHERE accepted AND starts_with(key, 'bot_') AND written_at <= {AS_OF} AND {AS_OF} < expires_at
"""

REGISTRY_COMPACT_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + """
SELECT key, value, written_at, expires_at, write_id FROM resolved
WHERE accepted AND written_at <= (SELECT max(written_at) FROM registry_writes)
  AND (SELECT max(written_at) FROM registry_writes) < expires_at
"""

REGISTRY_LIVE_COUNTS_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + """,
marks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 01:00:00+00',
                                TIMESTAMPTZ '2024-03-06 00:00:00+00', INTERVAL 1 HOUR)) AS as_of
)
SELECT m.as_of,
       count(r.key) FILTER (WHERE starts_with(r.key, 'bot_')) AS live_bot_keys,
       count(r.key) FILTER (WHERE starts_with(r.key, 'stat_')) AS live_stat_keys,
       count(r.key) FILTER (WHERE NOT starts_with(r.key, 'bot_') AND NOT starts_with(r.key, 'stat_')) AS live_other_keys
FROM marks m LEFT JOIN resolved r
  ON r.accepted AND r.written_at <= m.as_of AND m.as_of < r.expires_at
GROUP BY m.as_of
"""

REGISTRY_CHURN_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + """
SELECT CASE WHEN starts_with(key, 'bot_') THEN 'bot_' WHEN starts_with(key, 'stat_') THEN 'stat_'
            ELSE 'other' END AS prefix,
       make_timestamp(t_us - ((t_us % 3600000000) + 3600000000) % 3600000000) AT TIME ZONE 'UTC'
         AS hour_start,
       count(*) AS writes, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected
FROM resolved GROUP BY 1, 2
"""

REGISTRY_LAST_WINS_SQL = f"""
WITH last AS (
  SELECT key, arg_max(struct_pack(written_at := written_at, write_id := write_id, value := value, ttl_s := ttl_s),
                      struct_pack(written_at := written_at, write_id := write_id)) AS l
  FROM registry_writes WHERE written_at <= {AS_OF} GROUP BY key
)
SELECT key, l.value AS value, l.written_at AS written_at,
       make_timestamp(epoch_us(l.written_at) + l.ttl_s * 1000000) AT TIME ZONE 'UTC' AS expires_at,
       l.write_id AS write_id
FROM last WHERE {AS_OF} < make_timestamp(epoch_us(l.written_at) + l.ttl_s * 1000000) AT TIME ZONE 'UTC'
"""

LIVES_CTE = """
s AS (
  SELECT *, epoch_us(written_at) AS t_us, epoch_us(written_at) + ttl_s * 1000000 AS exp_us,
         lag(epoch_us(written_at) + ttl_s * 1000000) OVER (PARTITION BY set_name ORDER BY written_at, write_id) AS prev_exp_us
  FROM set_writes
),
st AS (
  SELECT *, CASE WHEN prev_exp_us IS NULL OR t_us >= prev_exp_us THEN 1 ELSE 0 END AS starts
  FROM s
),
lv AS (
  SELECT *, sum(starts) OVER (PARTITION BY set_name ORDER BY written_at, write_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life
  FROM st
),
lives AS (
  SELECT set_name, life, min(written_at) AS life_started_at, max(written_at) AS last_write_at,
         make_timestamp(arg_max(exp_us, struct_pack(a := written_at, b := write_id))) AT TIME ZONE 'UTC' AS expired_at,
         count(*) AS writes, count(DISTINCT member) AS members
  FROM lv GROUP BY set_name, life
)
"""

SET_LIVES_SQL = "WITH " + LIVES_CTE + """
SELECT set_name, life_started_at, last_write_at, expired_at, writes, members FROM lives
"""

SET_EXPIRY_SQL = "WITH " + LIVES_CTE + """,
last_life AS (
  SELECT set_name, max(life) AS life FROM lv GROUP BY set_name
)
SELECT DISTINCT lv.set_name, lv.member, l.life_started_at, l.expired_at AS expires_at
FROM lv JOIN last_life ll ON lv.set_name = ll.set_name AND lv.life = ll.life
JOIN lives l ON l.set_name = lv.set_name AND l.life = lv.life
WHERE (SELECT max(written_at) FROM set_writes) < l.expired_at
"""

SCREENED_TRAFFIC_SQL = "WITH RECURSIVE " + FIRST_WINS_CTE + "," + VALID_EVENTS_CTE + """
SELECT e."partition", e."offset", e.arrival_ts, e.ip, e.category_id, e."type",
       r.key IS NOT NULL AS is_bot, r.written_at AS bot_since
FROM ev e LEFT JOIN resolved r ON r.accepted AND r.key = 'bot_' || e.ip
  AND r.written_at <= e.arrival_ts AND e.arrival_ts < r.expires_at
"""
