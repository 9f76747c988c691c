-- Distinct plays per matched artist id; unmatched plays form the NULL group.
WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession, ts) song, artist, length
  FROM listen_log WHERE page = 'NextSong'
  ORDER BY sessionId, itemInSession, ts, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST
), lookup AS (
  SELECT title, artist_name, duration, arg_min_null(artist_id, song_id) AS artist_id
  FROM song_catalog GROUP BY title, artist_name, duration
)
SELECT l.artist_id, CAST(count(*) AS BIGINT) AS listen_count
FROM plays p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
GROUP BY l.artist_id
ORDER BY listen_count DESC, l.artist_id NULLS LAST
