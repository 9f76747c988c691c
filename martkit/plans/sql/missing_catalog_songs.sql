WITH plays AS (
    SELECT *, replace(lower(song), ' ', '') AS song_key, replace(lower(artist), ' ', '') AS artist_key
    FROM listen_log
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT min(song) AS song, min(artist) AS artist,
       count(DISTINCT (sessionId, itemInSession, ts)) AS plays,
       count(DISTINCT userId) FILTER (userId <> '') AS listeners
FROM plays
WHERE NOT EXISTS (
    SELECT 1 FROM song_catalog
    WHERE replace(lower(title), ' ', '') = song_key AND replace(lower(artist_name), ' ', '') = artist_key
)
GROUP BY song_key, artist_key
