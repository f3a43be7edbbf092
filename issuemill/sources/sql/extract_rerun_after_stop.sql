SELECT
    repository,
    entity,
    arg_max(status, run_no) AS last_status,
    max(run_no) FILTER (status IN ('complete', 'truncated')) AS landed_run_no,
    coalesce(arg_max(line_count, run_no) FILTER (status IN ('complete', 'truncated')), 0)::BIGINT AS record_count
FROM (SELECT repository, entity, run_no, status, sum(len(records)) AS line_count FROM $read_pages GROUP BY ALL)
GROUP BY ALL
