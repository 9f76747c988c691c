-- Play rows matched on title and artist name, numbered from 0 in time order.
WITH v AS (SELECT DISTINCT song_id, title, artist_id, artist_name FROM song_catalog),
m AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
         p.level, v.song_id, v.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         p.ts, p.itemInSession
  FROM listen_log p LEFT JOIN v ON p.song = v.title AND p.artist = v.artist_name
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY start_time, session_id, ts, song_id NULLS FIRST, itemInSession,
                                         artist_id NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
                                         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM m
