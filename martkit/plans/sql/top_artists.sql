-- The ten most played artist names over distinct plays matched exactly to the catalog.
WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession, ts) song, artist, length
  FROM listen_log WHERE page = 'NextSong'
  ORDER BY sessionId, itemInSession, ts, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST
), lookup AS (
  SELECT title, artist_name, duration, arg_min_null(artist_id, song_id) AS artist_id
  FROM song_catalog GROUP BY title, artist_name, duration
), artists AS (
  SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id
), per_name AS (
  SELECT a.artist_name, count(*) AS listen_count
  FROM plays p
  JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
  JOIN artists a ON a.artist_id = l.artist_id
  GROUP BY a.artist_name
)
SELECT CAST(row_number() OVER (ORDER BY listen_count DESC, artist_name) AS INTEGER) AS rank,
       artist_name, CAST(listen_count AS BIGINT) AS listen_count
FROM per_name ORDER BY listen_count DESC, artist_name LIMIT 10
