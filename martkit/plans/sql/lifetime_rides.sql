-- Rides per bike.
SELECT bikeid, CAST(count(*) AS BIGINT) AS cnt FROM bike_trips GROUP BY bikeid
