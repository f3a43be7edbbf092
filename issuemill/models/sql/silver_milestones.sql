SELECT * EXCLUDE (raw_json) FROM $typed_milestones
