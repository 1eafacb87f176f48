SELECT line_id, value, 1 AS one FROM text_lines
