SELECT min(line_id) AS first_line_id, CAST(count(*) AS BIGINT) AS copies, value
FROM stop_log
WHERE regexp_replace(value, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') <> ''
GROUP BY value HAVING count(*) >= 2
