SELECT line_id, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS record
FROM (SELECT line_id,
             string_split(CASE WHEN length(value) >= 4 THEN substring(value, 3, length(value) - 4) ELSE '' END, '}}{{') AS parts
      FROM stop_log)
