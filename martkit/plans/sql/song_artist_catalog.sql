-- Song versions fully outer joined to artist names on artist_id.
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name FROM song_catalog)
SELECT coalesce(s.artist_id, a.artist_id) AS artist_id, a.artist_name, s.song_id, s.title, s.duration
FROM songs s FULL OUTER JOIN artists a ON s.artist_id = a.artist_id
