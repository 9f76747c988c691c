-- Row count and headline finding of the four bike-share summaries.
WITH rides AS (SELECT bikeid, count(*) AS n FROM bike_trips GROUP BY 1),
cities AS (SELECT city, count(*) AS n FROM bike_stations GROUP BY 1)
SELECT 'older_riders' AS table_name, count(*) AS stored_rows, CAST(min(birthyear) AS VARCHAR) AS finding
FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
UNION ALL
SELECT 'younger_riders', count(*), CAST(max(birthyear) AS VARCHAR) FROM bike_trips WHERE birthyear > 2000
UNION ALL
SELECT 'lifetime_rides', count(*), (SELECT CAST(bikeid AS VARCHAR) FROM rides ORDER BY n DESC, bikeid LIMIT 1) FROM rides
UNION ALL
SELECT 'city_station_counts', count(*), (SELECT city FROM cities ORDER BY n DESC, city LIMIT 1) FROM cities
