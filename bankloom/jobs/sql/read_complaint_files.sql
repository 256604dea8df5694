SELECT * EXCLUDE (line_no, file_name) FROM delivered_complaints
