-- Users stored before 2026-04-01 upserted with every later play.
WITH plays AS (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         ts, sessionId AS session_id, itemInSession AS item_in_session
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''
), target AS (
  SELECT user_id,
         arg_max_null(first_name, (ts, session_id, item_in_session)) AS first_name,
         arg_max_null(last_name, (ts, session_id, item_in_session)) AS last_name,
         arg_max_null(gender, (ts, session_id, item_in_session)) AS gender,
         arg_max_null(level, (ts, session_id, item_in_session)) AS level
  FROM plays WHERE ts < 1775001600000 GROUP BY user_id
), batch AS (
  SELECT * FROM plays WHERE ts >= 1775001600000
)
SELECT * FROM target WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM batch
