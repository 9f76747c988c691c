-- Every user version at the user's latest play time, ties included.
WITH p AS (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''
)
SELECT DISTINCT p.user_id, p.first_name, p.last_name, p.gender, p.level
FROM p JOIN (SELECT user_id, max(ts) AS m FROM p GROUP BY user_id) x ON p.user_id = x.user_id AND p.ts = x.m
