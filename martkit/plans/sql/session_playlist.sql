-- Songs of the smallest session of an identified user, in item order.
WITH k AS (
  SELECT sessionId, userId FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
  ORDER BY sessionId, userId LIMIT 1
), o AS (
  SELECT l.*, (l.log_file, l.ts, l.artist IS NOT NULL, l.artist, l.song IS NOT NULL, l.song, l.firstName IS NOT NULL, l.firstName, l.lastName IS NOT NULL, l.lastName) AS w
  FROM listen_log l JOIN k USING (sessionId, userId) WHERE l.artist IS NOT NULL AND l.artist <> ''
)
SELECT itemInSession AS item_in_session, arg_max_null(artist, w) AS artist, arg_max_null(song, w) AS song,
       arg_max_null(firstName, w) AS first_name, arg_max_null(lastName, w) AS last_name
FROM o GROUP BY itemInSession ORDER BY itemInSession
