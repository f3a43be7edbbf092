-- The pages that each run reads of each entity if it gets that far, with the entity's status.
WITH endpoints(step, endpoint, entity, cap) AS (
    VALUES (1, 'labels', 'labels', 2), (2, 'milestones', 'milestones', 30),
           (3, 'issues', 'issues', 100), (4, 'issues/comments', 'comments', 100)
),
recorded AS (
    SELECT
        *,
        CASE WHEN http_status = 200 AND try(json_type(response_body)) = 'ARRAY'
            THEN try(json_extract(response_body, '$[*]')) END AS records
    FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY repository, run_no, endpoint, page_no ORDER BY request_id) = 1
),
possible AS (
    SELECT *, unnest(generate_series(1, cap)) AS page_no
    FROM (SELECT DISTINCT repository, run_no, unnest([1, 2, 3, 4]) AS step FROM api_pages) JOIN endpoints USING (step)
),
answered AS (
    SELECT p.*, if(r.request_id IS NULL, [], r.records) AS records
    FROM possible p LEFT JOIN recorded r USING (repository, run_no, endpoint, page_no)
),
visited AS (
    SELECT * FROM answered
    QUALIFY page_no <= min(if(len(records) >= 100, cap, page_no)) OVER (PARTITION BY repository, run_no, entity)
)
SELECT
    *,
    CASE
        WHEN step > min(step) FILTER (records IS NULL) OVER (PARTITION BY repository, run_no) THEN 'skipped'
        WHEN bool_or(records IS NULL) OVER of_entity THEN 'failed'
        WHEN bool_and(len(records) >= 100) OVER of_entity THEN 'truncated'
        ELSE 'complete'
    END AS status
FROM visited
WINDOW of_entity AS (PARTITION BY repository, run_no, entity)
