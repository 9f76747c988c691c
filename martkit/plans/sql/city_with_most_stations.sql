-- The city with the most stations, ties to the smaller city.
SELECT city, CAST(count(*) AS BIGINT) AS cnt FROM bike_stations GROUP BY city ORDER BY cnt DESC, city LIMIT 1
