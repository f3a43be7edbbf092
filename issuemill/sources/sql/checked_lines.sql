-- Every archived line as text, with what a load makes of it. Only the invalid byte FF is repaired exactly.
SELECT
    *,
    string_split(source_file, '/')[2] AS entity,
    regexp_matches(source_file, '^raw/(issues|comments|labels|milestones)/') AS is_loadable,
    CASE
        WHEN regexp_full_match(line_text, ' *') THEN 'blank'
        WHEN line_text IN ('\N', 'NULL') THEN 'null_token'
        WHEN NOT json_valid(line_text) THEN 'malformed'
    END AS fault
FROM (
    SELECT *, decode(replace(line_bytes::VARCHAR, '\xFF', '\xEF\xBF\xBD')::BLOB, 'replace') AS line_text
    FROM landing_lines
)
