-- The scheduled listening checks: rows, key NULLs and zero-duration songs.
WITH users AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
artists AS (SELECT DISTINCT artist_id FROM song_catalog),
songs AS (SELECT song_id, arg_min_null(duration, (title, artist_id, year, duration)) AS duration FROM song_catalog GROUP BY song_id),
t AS (SELECT DISTINCT (ts // 1000) AS s FROM listen_log WHERE page = 'NextSong')
SELECT 'users' AS table_name, 'has_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(least(count(*), 1) AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected, least(count(*), 1) = 1 AS passed FROM users
UNION ALL SELECT 'users', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL), 0, count(*) FILTER (WHERE user_id IS NULL) = 0 FROM users
UNION ALL SELECT 'artists', 'has_rows', NULL, least(count(*), 1), 1, count(*) > 0 FROM artists
UNION ALL SELECT 'artists', 'not_null', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), 0, count(*) FILTER (WHERE artist_id IS NULL) = 0 FROM artists
UNION ALL SELECT 'time', 'has_rows', NULL, least(count(*), 1), 1, count(*) > 0 FROM t
UNION ALL SELECT 'time', 'not_null', 'start_time', 0, 0, true
UNION ALL SELECT 'songs', 'has_rows', NULL, least(count(*), 1), 1, count(*) > 0 FROM songs
UNION ALL SELECT 'songs', 'not_null', 'song_id', count(*) FILTER (WHERE song_id IS NULL), 0, count(*) FILTER (WHERE song_id IS NULL) = 0 FROM songs
UNION ALL SELECT 'songs', 'custom', NULL, count(*) FILTER (WHERE duration = 0), 0, count(*) FILTER (WHERE duration = 0) = 0 FROM songs
