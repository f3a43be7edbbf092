SELECT source_file, modified_at, line_no, coalesce(fault, 'repaired') AS finding, line_text
FROM $checked_lines
WHERE fault IS NOT NULL OR encode(line_text) <> line_bytes
