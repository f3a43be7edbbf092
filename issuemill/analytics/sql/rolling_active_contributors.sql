WITH activity AS (SELECT DISTINCT user_id, created_at::DATE AS day FROM $activities),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date FROM activity)
SELECT
    full_date,
    count(DISTINCT user_id) FILTER (day = full_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > full_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d
FROM days LEFT JOIN activity ON day BETWEEN full_date - 27 AND full_date
GROUP BY ALL
