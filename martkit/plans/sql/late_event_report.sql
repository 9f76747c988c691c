-- Rows, late rows and the most days late per log file.
WITH d AS (
  SELECT log_file,
         date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE),
                   CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS days_late
  FROM listen_log
)
SELECT log_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_rows,
       CAST(coalesce(max(days_late) FILTER (WHERE days_late > 0), 0) AS INTEGER) AS max_days_late
FROM d GROUP BY log_file
