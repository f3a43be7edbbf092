SELECT
    'silver_' || entity AS model,
    record_id AS key_value,
    sum(copies)::BIGINT AS occurrences,
    count(*) AS load_count,
    max(copies) AS most_in_one_load
FROM (SELECT entity, record_id, ingestion_timestamp, count(*) AS copies FROM $all_payloads GROUP BY ALL)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
