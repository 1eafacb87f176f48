SELECT line_id, value FROM text_lines WHERE value IS DISTINCT FROM 'b'
