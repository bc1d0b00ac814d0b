SELECT file_id, line_no, reason, line FROM (${checked_extract_lines}) WHERE reason IS NOT NULL
