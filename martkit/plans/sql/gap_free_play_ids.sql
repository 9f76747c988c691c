-- Distinct plays numbered 1..N in order of ts, session and item.
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS BIGINT) AS play_number,
       sessionId AS session_id, itemInSession AS item_in_session, ts
FROM p
