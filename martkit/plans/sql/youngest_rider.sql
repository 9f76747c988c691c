-- Highest birth year among riders born after 2000, with its trips.
SELECT birthyear, CAST(count(*) AS BIGINT) AS trips FROM bike_trips
WHERE birthyear > 2000 GROUP BY birthyear ORDER BY birthyear DESC LIMIT 1
