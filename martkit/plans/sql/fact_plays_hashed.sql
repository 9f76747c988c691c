-- Play rows matched on title, artist and whole-second duration, keyed by md5(session || start).
WITH v AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_catalog),
m AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
         p.level, v.song_id, v.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM listen_log p LEFT JOIN v
    ON p.song = v.title AND p.artist = v.artist_name AND floor(p.length) = floor(v.duration)
  WHERE p.page = 'NextSong'
)
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, *
FROM m
