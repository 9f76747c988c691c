-- The bike with the most rides, ties to the smaller id.
SELECT bikeid, CAST(count(*) AS BIGINT) AS cnt FROM bike_trips GROUP BY bikeid ORDER BY cnt DESC, bikeid LIMIT 1
