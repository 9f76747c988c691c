-- NULLs per column of the activity log and trip tables.
SELECT 'listen_log' AS table_name, 'artist' AS column_name, CAST(count(*) FILTER (WHERE "artist" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "artist" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'auth' AS column_name, CAST(count(*) FILTER (WHERE "auth" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "auth" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'firstName' AS column_name, CAST(count(*) FILTER (WHERE "firstName" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "firstName" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "gender" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'itemInSession' AS column_name, CAST(count(*) FILTER (WHERE "itemInSession" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "itemInSession" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'lastName' AS column_name, CAST(count(*) FILTER (WHERE "lastName" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "lastName" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'length' AS column_name, CAST(count(*) FILTER (WHERE "length" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "length" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'level' AS column_name, CAST(count(*) FILTER (WHERE "level" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "level" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'location' AS column_name, CAST(count(*) FILTER (WHERE "location" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "location" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'method' AS column_name, CAST(count(*) FILTER (WHERE "method" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "method" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'page' AS column_name, CAST(count(*) FILTER (WHERE "page" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "page" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'registration' AS column_name, CAST(count(*) FILTER (WHERE "registration" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "registration" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'sessionId' AS column_name, CAST(count(*) FILTER (WHERE "sessionId" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "sessionId" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'song' AS column_name, CAST(count(*) FILTER (WHERE "song" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "song" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE "status" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "status" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'ts' AS column_name, CAST(count(*) FILTER (WHERE "ts" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "ts" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userAgent' AS column_name, CAST(count(*) FILTER (WHERE "userAgent" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "userAgent" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userId' AS column_name, CAST(count(*) FILTER (WHERE "userId" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "userId" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'log_file' AS column_name, CAST(count(*) FILTER (WHERE "log_file" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "log_file" IS NULL) = 0 AS passed FROM listen_log
UNION ALL
SELECT 'bike_trips' AS table_name, 'trip_id' AS column_name, CAST(count(*) FILTER (WHERE "trip_id" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "trip_id" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'start_time' AS column_name, CAST(count(*) FILTER (WHERE "start_time" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "start_time" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'end_time' AS column_name, CAST(count(*) FILTER (WHERE "end_time" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "end_time" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'bikeid' AS column_name, CAST(count(*) FILTER (WHERE "bikeid" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "bikeid" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'tripduration' AS column_name, CAST(count(*) FILTER (WHERE "tripduration" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "tripduration" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'from_station_id' AS column_name, CAST(count(*) FILTER (WHERE "from_station_id" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "from_station_id" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'from_station_name' AS column_name, CAST(count(*) FILTER (WHERE "from_station_name" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "from_station_name" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'to_station_id' AS column_name, CAST(count(*) FILTER (WHERE "to_station_id" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "to_station_id" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'to_station_name' AS column_name, CAST(count(*) FILTER (WHERE "to_station_name" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "to_station_name" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'usertype' AS column_name, CAST(count(*) FILTER (WHERE "usertype" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "usertype" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "gender" IS NULL) = 0 AS passed FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'birthyear' AS column_name, CAST(count(*) FILTER (WHERE "birthyear" IS NULL) AS BIGINT) AS observed,
       count(*) FILTER (WHERE "birthyear" IS NULL) = 0 AS passed FROM bike_trips
