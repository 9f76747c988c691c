-- Per session: identified user, first and last event, events, plays and seconds listened.
WITH e AS (
  SELECT DISTINCT ON (sessionId, itemInSession, ts) sessionId, ts, userId, page, length
  FROM listen_log
  ORDER BY sessionId, itemInSession, ts, userId NULLS FIRST, page NULLS FIRST, length NULLS FIRST
)
SELECT sessionId AS session_id, max(CASE WHEN userId <> '' THEN userId END) AS user_id, min(ts) AS first_ts,
       max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds
FROM e GROUP BY sessionId
