-- Distinct non-empty user ids among plays.
SELECT CAST(count(DISTINCT userId) AS BIGINT) AS users
FROM listen_log WHERE page = 'NextSong' AND userId <> ''
