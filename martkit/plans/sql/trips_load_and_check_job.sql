-- Rows loaded into the trips and stations tables.
SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS loaded_rows, count(*) > 0 AS has_rows FROM bike_trips
UNION ALL
SELECT 'stations', CAST(count(*) AS BIGINT), count(*) > 0 FROM bike_stations
