-- Identified listeners of the song with the most distinct listeners.
WITH r AS (SELECT * FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''),
s AS (SELECT song FROM r GROUP BY song ORDER BY count(DISTINCT userId) DESC, song NULLS LAST LIMIT 1)
SELECT userId AS user_id,
       arg_max_null(firstName, (log_file, ts, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS first_name,
       arg_max_null(lastName, (log_file, ts, firstName IS NOT NULL, firstName, lastName IS NOT NULL, lastName)) AS last_name
FROM r JOIN s USING (song) GROUP BY userId
