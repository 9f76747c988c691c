-- Per identified user and day: sessions with a play, distinct plays and seconds listened.
WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession, ts) sessionId, ts, userId, length
  FROM listen_log WHERE page = 'NextSong'
  ORDER BY sessionId, itemInSession, ts, userId NULLS FIRST, length NULLS FIRST
)
SELECT CAST(userId AS BIGINT) AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
       CAST(count(DISTINCT sessionId) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS plays,
       coalesce(sum(length), 0.0) AS listen_seconds
FROM plays WHERE userId <> '' GROUP BY 1, 2
