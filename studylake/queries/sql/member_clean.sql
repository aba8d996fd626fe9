SELECT * EXCLUDE (line) FROM {member_records}
