WITH RECURSIVE urls AS MATERIALIZED (SELECT DISTINCT issue_url FROM $current_issues WHERE issue_url IS NOT NULL),
mentions AS (
    SELECT
        issue_url AS here,
        regexp_replace(issue_url, '[^/]*\z', '') || unnest(regexp_extract_all(body, '#([0-9]+)', 1)) AS there
    FROM (SELECT issue_url, body FROM $current_issues UNION ALL SELECT issue_url, body FROM $current_comments)
),
links AS MATERIALIZED (
    SELECT * FROM (SELECT here, there FROM mentions UNION SELECT there, here FROM mentions)
    WHERE here IN (SELECT * FROM urls) AND there IN (SELECT * FROM urls)
),
reach AS (
    SELECT issue_url, issue_url AS origin FROM urls
    UNION
    SELECT there, origin FROM reach JOIN links ON here = issue_url WHERE origin < there
),
members AS (SELECT issue_url, min(origin) AS group_url FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_url) AS group_size FROM members
