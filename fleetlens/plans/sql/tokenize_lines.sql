WITH toks AS (
  SELECT line_id, list_filter(regexp_split_to_array(value, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '') AS ws FROM text_lines),
occ AS (
  SELECT line_id, unnest(range(len(ws)))::INTEGER AS pos, unnest(ws) AS word FROM toks),
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM occ GROUP BY word)
SELECT line_id, pos, word FROM occ
