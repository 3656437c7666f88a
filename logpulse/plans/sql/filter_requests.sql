SELECT * FROM log_files WHERE contains(line, 'GET') OR contains(line, 'POST')
