-- Distinct trip station ids without a station row.
SELECT 'from_station_id' AS column_name, CAST(count(*) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected, count(*) = 0 AS passed
FROM (SELECT DISTINCT from_station_id AS k FROM bike_trips) t WHERE NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.id = t.k)
UNION ALL
SELECT 'to_station_id', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), count(*) = 0
FROM (SELECT DISTINCT to_station_id AS k FROM bike_trips) t WHERE NOT EXISTS (SELECT 1 FROM bike_stations s WHERE s.id = t.k)
