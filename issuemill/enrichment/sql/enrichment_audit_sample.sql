SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM (SELECT DISTINCT model_name, severity, issue_id FROM issues_enrich)
WHERE issue_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
WINDOW stratum AS (PARTITION BY model_name, severity)
QUALIFY row_number() OVER (stratum ORDER BY sha256(issue_id)) <= 25
