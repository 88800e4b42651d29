SELECT * EXCLUDE (source_file, received_at) FROM sellout_lines_typed
