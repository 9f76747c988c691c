-- Repeated identifiers per table (NULL counts as one value).
SELECT 'song_catalog' AS table_name, 'song_id' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT song_id FROM song_catalog)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT song_id FROM song_catalog)) AS passed FROM song_catalog
UNION ALL
SELECT 'bike_trips' AS table_name, 'trip_id' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM bike_trips)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM bike_trips)) AS passed FROM bike_trips
UNION ALL
SELECT 'bike_stations' AS table_name, 'id' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM bike_stations)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT id FROM bike_stations)) AS passed FROM bike_stations
UNION ALL
SELECT 'border_arrivals' AS table_name, 'cicid' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT cicid FROM border_arrivals)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT cicid FROM border_arrivals)) AS passed FROM border_arrivals
UNION ALL
SELECT 'airlines' AS table_name, 'airline_id' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT airline_id FROM airlines)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT airline_id FROM airlines)) AS passed FROM airlines
UNION ALL
SELECT 'airports' AS table_name, 'ident' AS column_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT ident FROM airports)) AS BIGINT) AS observed,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT ident FROM airports)) AS passed FROM airports
