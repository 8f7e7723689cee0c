SELECT * EXCLUDE (fields) FROM checked_lines WHERE reason IS NOT NULL
