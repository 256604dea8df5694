SELECT DISTINCT * EXCLUDE (line_id, source_file, received_at, unnamed_14) FROM complaints
