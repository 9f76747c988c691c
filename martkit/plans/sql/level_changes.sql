-- Users whose first and latest play levels differ.
WITH p AS (
  SELECT CAST(userId AS BIGINT) AS user_id,
         arg_min_null(level, (ts, sessionId, itemInSession)) AS first_level,
         arg_max_null(level, (ts, sessionId, itemInSession)) AS latest_level
  FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1
)
SELECT * FROM p WHERE first_level IS DISTINCT FROM latest_level
