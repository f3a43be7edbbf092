-- The lines of each loadable file's newest version.
SELECT * FROM $checked_lines WHERE is_loadable QUALIFY modified_at = max(modified_at) OVER (PARTITION BY source_file)
