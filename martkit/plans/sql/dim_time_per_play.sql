-- Time parts of every distinct play, keeping milliseconds (weekday Monday = 0).
WITH p AS (
  SELECT DISTINCT sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong'
), t AS (
  SELECT sessionId, itemInSession, make_timestamp(ts * 1000) AS start_time FROM p
)
SELECT sessionId AS session_id, itemInSession AS item_in_session, start_time,
       strftime(start_time, '%H:%M:%S.%g') AS time_of_day,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t
