SELECT * EXCLUDE (file_name, line_no) FROM parsed_file_lines
