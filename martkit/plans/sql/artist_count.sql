-- Rows and distinct ids of the distinct-rows artists table.
WITH a AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
)
SELECT CAST(count(*) AS BIGINT) AS artist_rows, CAST(count(DISTINCT artist_id) AS BIGINT) AS artist_ids FROM a
