-- Plays with the song id of each exact catalog match.
SELECT l.sessionId AS session_id, l.itemInSession AS item_in_session, l.ts, l.userId AS user_id, c.song_id
FROM listen_log l
LEFT JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name AND l.length = c.duration
WHERE l.page = 'NextSong'
