-- Artist, song and length at the smallest (session, item) key with an artist.
WITH k AS (
  SELECT sessionId, itemInSession FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
  ORDER BY sessionId, itemInSession LIMIT 1
)
SELECT arg_max_null(l.artist, (l.log_file, l.ts, l.artist IS NOT NULL, l.artist, l.song IS NOT NULL, l.song, l.length IS NOT NULL, l.length)) AS artist,
       arg_max_null(l.song, (l.log_file, l.ts, l.artist IS NOT NULL, l.artist, l.song IS NOT NULL, l.song, l.length IS NOT NULL, l.length)) AS song,
       arg_max_null(l.length, (l.log_file, l.ts, l.artist IS NOT NULL, l.artist, l.song IS NOT NULL, l.song, l.length IS NOT NULL, l.length)) AS length
FROM listen_log l JOIN k USING (sessionId, itemInSession)
WHERE l.artist IS NOT NULL AND l.artist <> ''
