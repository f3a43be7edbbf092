-- Every listing is tried up to the page after its last recorded one, which is empty.
WITH endpoints(step, endpoint, entity) AS (
    VALUES (1, 'labels', 'labels'), (2, 'milestones', 'milestones'),
           (3, 'issues', 'issues'), (4, 'issues/comments', 'comments')
),
recorded AS (
    SELECT
        *,
        CASE WHEN http_status = 200 AND try(json_type(response_body)) = 'ARRAY'
            THEN try(json_array_length(response_body)) END AS size
    FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY repository, run_no, endpoint, page_no ORDER BY request_id) = 1
),
possible AS (
    SELECT repository, run_no, step, endpoint, entity, unnest(generate_series(1, page_count + 1)) AS page_no
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM (
        SELECT repository, run_no, count(*) AS page_count FROM recorded GROUP BY ALL
    )) JOIN endpoints USING (step)
),
endings AS (
    SELECT *, sum(size) OVER (PARTITION BY repository, run_no, step ORDER BY page_no) AS total
    FROM (
        SELECT p.*, if(r.request_id IS NULL, 0, r.size) AS size, http_status, response_body
        FROM possible p LEFT JOIN recorded r USING (repository, run_no, endpoint, page_no)
    )
    QUALIFY page_no = min(page_no) FILTER (coalesce(size, 0) < 100) OVER (PARTITION BY repository, run_no, step)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN step > min(step) FILTER (size IS NULL) OVER (PARTITION BY repository, run_no) THEN 'skipped'
            WHEN size IS NOT NULL THEN 'complete'
            WHEN http_status = 403 THEN 'refused'
            WHEN http_status = 200 THEN 'bad_body'
            ELSE 'http_error'
        END AS status
    FROM endings
)
SELECT
    repository, run_no, entity, status,
    if(status = 'skipped', 0, page_no)::INTEGER AS pages_read,
    if(status = 'complete', total, 0)::BIGINT AS record_count,
    CASE WHEN status NOT IN ('complete', 'skipped') THEN http_status END AS http_status,
    CASE WHEN status NOT IN ('complete', 'skipped') THEN response_body END AS message
FROM judged
