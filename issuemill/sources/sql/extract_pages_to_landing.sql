-- The fields of raw_json may come in any order.
SELECT
    repository,
    entity,
    row_number() OVER (PARTITION BY repository, entity ORDER BY page_no, place) AS line_no,
    record ->> 'id' AS record_id,
    record::VARCHAR AS raw_json
FROM (
    SELECT repository, entity, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM $read_pages
    WHERE run_no = 1 AND status IN ('complete', 'truncated')
)
