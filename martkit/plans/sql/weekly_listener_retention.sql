WITH active AS (
    SELECT DISTINCT userId, date_trunc('week', make_timestamp(ts * 1000))::DATE AS week
    FROM listen_log
    WHERE page = 'NextSong' AND userId <> ''
),
first AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY cohort_week),
spans AS (
    SELECT cohort_week, cohort_users,
           unnest(range(1, 1 + ((SELECT max(week) FROM active) - cohort_week)::BIGINT // 7))::INT AS weeks_later
    FROM cohorts
),
returned AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS returned_users
    FROM active JOIN first USING (userId)
    WHERE week > cohort_week
    GROUP BY ALL
)
SELECT cohort_week, weeks_later, cohort_users, coalesce(returned_users, 0) AS returned_users,
       coalesce(returned_users, 0) / cohort_users AS retention
FROM spans LEFT JOIN returned USING (cohort_week, weeks_later)
