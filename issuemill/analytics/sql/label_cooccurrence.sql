WITH named AS (SELECT issue_id, label_name, count(*) OVER (PARTITION BY label_name) AS issues FROM $named_issues),
pairs AS (
    SELECT
        a.label_name AS label_a, b.label_name AS label_b, count(*) AS issues_both,
        a.issues AS issues_a, b.issues AS issues_b
    FROM named a JOIN named b ON a.issue_id = b.issue_id AND a.label_name < b.label_name
    GROUP BY ALL
)
SELECT *, issues_both * (SELECT count(*) FROM $current_issues) / (issues_a * issues_b) AS lift FROM pairs
