-- Stations per city.
SELECT city, CAST(count(*) AS BIGINT) AS cnt FROM bike_stations GROUP BY city
