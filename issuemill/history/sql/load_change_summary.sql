WITH payloads AS (SELECT * FROM $all_payloads WHERE entity IN ('issues', 'comments')),
versions AS (
    SELECT entity, record_id, ingestion_timestamp, coalesce(max(updated_at), '-infinity') AS age
    FROM payloads WHERE record_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, lag(age) OVER (PARTITION BY entity, record_id ORDER BY ingestion_timestamp) AS age_before FROM versions
),
loads AS (
    SELECT entity, ingestion_timestamp, count(*) AS row_count, count(*) - count(record_id) AS null_ids
    FROM payloads GROUP BY ALL
),
counted AS (
    SELECT
        loads.*,
        count(record_id) FILTER (age_before IS NULL) AS inserted,
        count(*) FILTER (age > age_before) AS newer,
        count(*) FILTER (age = age_before) AS unchanged,
        count(*) FILTER (age < age_before) AS outdated
    FROM loads LEFT JOIN compared USING (entity, ingestion_timestamp)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT record_id) FROM versions v
    WHERE v.entity = c.entity AND v.ingestion_timestamp <= c.ingestion_timestamp
) AS fact_rows
FROM counted c
