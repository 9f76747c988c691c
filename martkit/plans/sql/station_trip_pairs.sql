SELECT from_station_id, to_station_id, count(*) AS trips, median(tripduration::DOUBLE) AS median_duration
FROM bike_trips
GROUP BY from_station_id, to_station_id
