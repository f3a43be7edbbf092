SELECT * FROM $fact_issues
