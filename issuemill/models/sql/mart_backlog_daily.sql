WITH issues AS $current_issues,
days AS (
    SELECT
        date_key,
        full_date,
        (SELECT count(*) FROM issues WHERE created_at::DATE = full_date) AS issues_created,
        (SELECT count(*) FROM issues WHERE closed_at::DATE = full_date) AS issues_closed
    FROM $dim_dates
    WHERE full_date >= (SELECT min(created_at)::DATE FROM issues)
      AND full_date <= (SELECT max(greatest(created_at, updated_at, closed_at))::DATE FROM issues)
)
SELECT
    *,
    issues_created - issues_closed AS net_change,
    (sum(issues_created) OVER so_far)::BIGINT AS cumulative_created,
    (sum(issues_closed) OVER so_far)::BIGINT AS cumulative_closed,
    (sum(issues_created - issues_closed) OVER so_far)::BIGINT AS backlog
FROM days
WINDOW so_far AS (ORDER BY full_date)
