WITH RECURSIVE urls AS (SELECT issue_url FROM $current_issues),
candidates AS (
    SELECT
        *,
        regexp_replace(issue_url, '[^/]*\z', '')
        || nullif(regexp_extract(body, '(?i)duplicate of #([0-9]+)', 1), '') AS target_url
    FROM $current_comments
),
marks AS MATERIALIZED (
    SELECT issue_url, target_url FROM candidates
    WHERE issue_url <> target_url AND issue_url IN (SELECT * FROM urls) AND target_url IN (SELECT * FROM urls)
    QUALIFY row_number() OVER (PARTITION BY issue_url ORDER BY created_at DESC NULLS LAST, comment_id DESC) = 1
),
walks AS (
    SELECT issue_url, target_url AS reached, [issue_url] AS visited FROM marks
    UNION ALL
    SELECT w.issue_url, m.target_url, list_append(visited, reached)
    FROM walks w JOIN marks m ON m.issue_url = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT issue_url, target_url, reached AS root_url, len(visited)::INT AS hops
FROM marks LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT issue_url FROM marks)) USING (issue_url)
