-- Exactly one row per play row, matched on space-free lower-case names and exact duration.
WITH lookup AS (
  SELECT lower(replace(title, ' ', '')) AS tk, lower(replace(artist_name, ' ', '')) AS ak, duration,
         min(song_id) AS song_id, arg_min_null(artist_id, song_id) AS artist_id
  FROM song_catalog GROUP BY ALL
), m AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         l.song_id, l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         p.ts, p.itemInSession, p.log_file
  FROM listen_log p LEFT JOIN lookup l
    ON lower(replace(p.song, ' ', '')) = l.tk AND lower(replace(p.artist, ' ', '')) = l.ak AND p.length = l.duration
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY ts, session_id, itemInSession, log_file, song_id NULLS FIRST,
  artist_id NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM m
