SELECT line_id, [line_id, 100 * line_id, CAST(42 AS BIGINT)] AS "values" FROM text_lines
