SELECT file_path, line_no, line FROM log_lines WHERE starts_with(file_path, 'log_data/2018/1')
