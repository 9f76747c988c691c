-- Unbroken runs of each user's plays at one level, numbered and closed by the start of the next run.
WITH plays AS (
  SELECT CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession,
         lag(level) OVER w AS before, row_number() OVER w AS place
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''
  WINDOW w AS (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts, sessionId, itemInSession, level)
), starts AS (
  SELECT *, make_timestamp(ts * 1000) AS valid_from FROM plays WHERE place = 1 OR level <> before
)
SELECT user_id, CAST(row_number() OVER p AS INTEGER) AS period, level, valid_from, lead(valid_from) OVER p AS valid_to
FROM starts WINDOW p AS (PARTITION BY user_id ORDER BY place)
