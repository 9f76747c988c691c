-- Latest ts, distinct events and plays per user id (empty id included).
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession, ts) userId, ts, page FROM listen_log
           ORDER BY sessionId, itemInSession, ts, userId NULLS FIRST, page NULLS FIRST)
SELECT userId AS user_id, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM e GROUP BY userId
