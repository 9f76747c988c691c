-- Stored users plus the first later play of each new user.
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
), firsts AS (
  SELECT user_id,
         arg_min_null(first_name, (ts, session_id, item_in_session)) AS first_name,
         arg_min_null(last_name, (ts, session_id, item_in_session)) AS last_name,
         arg_min_null(gender, (ts, session_id, item_in_session)) AS gender,
         arg_min_null(level, (ts, session_id, item_in_session)) AS level
  FROM batch GROUP BY user_id
)
SELECT * FROM target
UNION ALL
SELECT * FROM firsts WHERE user_id NOT IN (SELECT user_id FROM target)
