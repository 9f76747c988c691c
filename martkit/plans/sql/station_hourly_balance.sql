-- Departures, arrivals and net change per station and hour.
WITH d AS (SELECT from_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, count(*) AS departures
           FROM bike_trips GROUP BY 1, 2),
a AS (SELECT to_station_id AS station_id, date_trunc('hour', end_time) AS hour_start, count(*) AS arrivals
      FROM bike_trips GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.hour_start, a.hour_start) AS hour_start,
       CAST(coalesce(departures, 0) AS BIGINT) AS departures, CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(arrivals, 0) - coalesce(departures, 0) AS BIGINT) AS net_change
FROM d FULL OUTER JOIN a ON d.station_id = a.station_id AND d.hour_start = a.hour_start
