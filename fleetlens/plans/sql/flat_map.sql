SELECT line_id, k, value FROM (
  SELECT line_id, unnest([0, 1, 2]) AS k, unnest([line_id, 100 * line_id, CAST(42 AS BIGINT)]) AS value FROM text_lines)
