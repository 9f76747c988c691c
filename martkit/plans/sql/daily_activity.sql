-- Per day: distinct plays, identified listeners, paid plays and seconds listened.
WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession, ts) ts, userId, level, length
  FROM listen_log WHERE page = 'NextSong'
  ORDER BY sessionId, itemInSession, ts, userId NULLS FIRST, level NULLS FIRST, length NULLS FIRST
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners,
       CAST(count(*) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_plays,
       coalesce(sum(length), 0.0) AS listen_seconds
FROM plays GROUP BY 1
