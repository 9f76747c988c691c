-- Row count of each input table.
SELECT 'listen_log' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM listen_log
UNION ALL
SELECT 'song_catalog' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM song_catalog
UNION ALL
SELECT 'log_lines' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM log_lines
UNION ALL
SELECT 'bike_trips' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_stations' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM bike_stations
UNION ALL
SELECT 'border_arrivals' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM border_arrivals
UNION ALL
SELECT 'arrival_codes' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM arrival_codes
UNION ALL
SELECT 'city_demographics' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM city_demographics
UNION ALL
SELECT 'airports' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM airports
UNION ALL
SELECT 'airlines' AS table_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM airlines
