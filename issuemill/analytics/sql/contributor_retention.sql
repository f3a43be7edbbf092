WITH activity AS $activities,
members AS (SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM activity GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL),
returns AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, created_at)::INT AS months_since,
        count(DISTINCT user_id) AS active_users
    FROM activity JOIN members USING (user_id)
    GROUP BY ALL
)
SELECT *, active_users / cohort_size AS retention FROM returns JOIN sizes USING (cohort_month)
