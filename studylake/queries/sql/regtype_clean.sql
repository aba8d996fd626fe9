SELECT * EXCLUDE (line) FROM {regtype_records}
