-- Merging load by load ends where a full rebuild does.
SELECT * FROM $fact_issues
