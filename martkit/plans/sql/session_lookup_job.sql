-- Session-item lookup: latest log file, then greatest ts, wins each key.
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, (log_file, ts, artist IS NOT NULL, artist, song IS NOT NULL, song, length IS NOT NULL, length)) AS artist,
       arg_max_null(song, (log_file, ts, artist IS NOT NULL, artist, song IS NOT NULL, song, length IS NOT NULL, length)) AS song,
       arg_max_null(length, (log_file, ts, artist IS NOT NULL, artist, song IS NOT NULL, song, length IS NOT NULL, length)) AS length
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
GROUP BY sessionId, itemInSession
