SELECT line_id, value FROM stop_log ORDER BY line_id LIMIT 20
