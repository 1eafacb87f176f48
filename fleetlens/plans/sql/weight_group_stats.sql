WITH wrecs AS (
  SELECT line_id, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS record
  FROM (SELECT line_id, string_split(regexp_replace(value, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '}}{{') AS parts FROM stop_log)),
wflds AS (
  SELECT line_id, pos, f, list_position(list_transform(f, lambda t: (length(t) - length(replace(t, '=', ''))) <> 1), true) AS b
  FROM (SELECT line_id, pos,
               string_split(CASE WHEN starts_with(record, '{{}}') THEN substring(record, 3, length(record) - 4) WHEN starts_with(record, '{{') THEN substring(record, 3)
                                 WHEN starts_with(record, '}}') THEN substring(record, 1, length(record) - 2) ELSE record END, '}{') AS f
        FROM wrecs)),
wparsed AS (
  SELECT line_id, pos,
         CASE WHEN b IS NOT NULL THEN CASE WHEN (length(f[b]) - length(replace(f[b], '=', ''))) = 0 THEN 'no_equals' ELSE 'several_equals' END END AS reason,
         list_transform(list_filter(f, lambda t: starts_with(t, 'svorio grupe=')),
                        lambda t: replace(replace(substring(t, 14), '}}', ''), '{{', ''))[-1] AS weight_group,
         COALESCE(list_filter(list_transform(list_filter(f, lambda t: starts_with(t, 'svoris=')),
                                             lambda t: CASE WHEN regexp_full_match(regexp_replace(replace(replace(substring(t, 8), '}}', ''), '{{', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(substring(t, 8), '}}', ''), '{{', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END),
                              lambda x: x IS NOT NULL)[-1], 0.0) AS weight
  FROM wflds),
wrecords AS (
  SELECT line_id, pos, weight_group, weight FROM wparsed
  WHERE reason IS NULL AND weight_group IS NOT NULL AND weight_group <> '')
SELECT weight_group, CAST(count(*) AS BIGINT) AS count, sum(weight) AS sum, sum(weight) / count(*) AS mean,
       min(weight) AS min, max(weight) AS max
FROM wrecords GROUP BY weight_group
