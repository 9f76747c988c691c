-- Fully repeated rows per input table.
SELECT 'listen_log' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log)) AS passed FROM listen_log
UNION ALL
SELECT 'song_catalog' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_catalog)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM song_catalog)) AS passed FROM song_catalog
UNION ALL
SELECT 'log_lines' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log_lines)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM log_lines)) AS passed FROM log_lines
UNION ALL
SELECT 'bike_trips' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_trips)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_trips)) AS passed FROM bike_trips
UNION ALL
SELECT 'bike_stations' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_stations)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_stations)) AS passed FROM bike_stations
UNION ALL
SELECT 'border_arrivals' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM border_arrivals)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM border_arrivals)) AS passed FROM border_arrivals
UNION ALL
SELECT 'arrival_codes' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_codes)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_codes)) AS passed FROM arrival_codes
UNION ALL
SELECT 'city_demographics' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS passed FROM city_demographics
UNION ALL
SELECT 'airports' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) AS passed FROM airports
UNION ALL
SELECT 'airlines' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airlines)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM airlines)) AS passed FROM airlines
