SELECT * EXCLUDE (repository, raw_json) FROM $typed_issues
