SELECT * EXCLUDE (period) FROM programme_lines
