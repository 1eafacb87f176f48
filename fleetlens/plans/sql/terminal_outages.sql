WITH arrivals AS (
  SELECT coalesce(source, regexp_replace(string_split(log_file, '/')[-1], '\.log$', '')) AS terminal, received_at FROM stop_log),
silences AS (
  SELECT terminal, received_at AS last_line_at, lead(received_at) OVER (PARTITION BY terminal ORDER BY received_at) AS next_line_at FROM arrivals)
SELECT *, date_diff('microsecond', last_line_at, coalesce(next_line_at, (SELECT max(received_at) FROM stop_log))) / 3.6e9 AS hours
FROM silences WHERE hours > 48
