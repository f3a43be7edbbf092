SELECT * EXCLUDE (updated_at, raw_json) FROM $typed_labels
