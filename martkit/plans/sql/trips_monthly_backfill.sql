-- Trips per month of their start time in 2025.
SELECT make_date(year(start_time), month(start_time), 1) AS month_start, CAST(count(*) AS BIGINT) AS trips
FROM bike_trips WHERE start_time >= TIMESTAMP '2025-01-01' AND start_time < TIMESTAMP '2026-01-01'
GROUP BY 1
