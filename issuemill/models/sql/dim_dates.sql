SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::DATE AS full_date,
    year(d)::INT AS year,
    quarter(d)::INT AS quarter,
    month(d)::INT AS month,
    strftime(d, '%b') AS month_name,
    weekofyear(d)::INT AS week_of_year,
    day(d)::INT AS day,
    isodow(d)::INT AS day_of_week,
    strftime(d, '%a') AS day_name,
    isodow(d) > 5 AS is_weekend,
    date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date,
    date_trunc('quarter', d)::DATE AS quarter_start_date,
    (date_trunc('quarter', d) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end_date
FROM generate_series(DATE '2010-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS days(d)
