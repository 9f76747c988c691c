-- Lowest birth year among riders born in 1945 or earlier, with its trips.
SELECT birthyear, CAST(count(*) AS BIGINT) AS trips FROM bike_trips
WHERE birthyear > 0 AND birthyear <= 1945 GROUP BY birthyear ORDER BY birthyear LIMIT 1
