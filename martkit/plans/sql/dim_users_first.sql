-- Users as first seen playing.
SELECT CAST(userId AS BIGINT) AS user_id,
       arg_min_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_min_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_min_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_min_null(level, (ts, sessionId, itemInSession)) AS level
FROM listen_log WHERE page = 'NextSong' AND userId <> ''
GROUP BY CAST(userId AS BIGINT)
