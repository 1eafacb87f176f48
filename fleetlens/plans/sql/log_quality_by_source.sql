WITH src AS (
  SELECT line_id, value, source, CAST(regexp_replace(value, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' AS INTEGER) AS blank FROM stop_log),
recs AS (
  SELECT line_id, source, blank, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS record
  FROM (SELECT line_id, source, blank, 
               string_split(CASE WHEN length(value) >= 4 THEN substring(value, 3, length(value) - 4) ELSE '' END, '}}{{') AS parts
        FROM src)),
flds AS (
  SELECT line_id, source, blank, pos, f, list_position(list_transform(f, lambda t: (length(t) - length(replace(t, '=', ''))) <> 1), true) AS b
  FROM (SELECT line_id, source, blank, pos, string_split(record, '}{') AS f FROM recs)),
rd AS (
  SELECT line_id, source, blank, pos,
         COALESCE(b IS NOT NULL AND (length(f[b]) - length(replace(f[b], '=', ''))) >= 2, false) AS several_equals,
         CASE WHEN b IS NULL THEN f ELSE f[1:b - 1] END AS kept
  FROM flds),
parsed AS (
  SELECT line_id, source, blank, pos, several_equals,
         substring(list_filter(kept, lambda t: starts_with(t, 'marsrutas='))[-1], 11) AS route,
         substring(list_filter(kept, lambda t: starts_with(t, 'sustojimo data='))[-1], 16) AS stop_date,
         substring(list_filter(kept, lambda t: starts_with(t, 'Masinos tipas='))[-1], 15) AS vehicle_type,
         substring(list_filter(kept, lambda t: starts_with(t, 'svoris='))[-1], 8) AS weight_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'siuntu skaicius='))[-1], 17) AS parcel_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'svorio grupe='))[-1], 14) AS weight_group
  FROM rd),
flagged AS (
  SELECT source, pos, blank,
         CASE WHEN several_equals THEN 'several_equals'
              WHEN route IS NULL OR stop_date IS NULL OR vehicle_type IS NULL OR weight_text IS NULL THEN 'incomplete'
              WHEN CASE WHEN regexp_full_match(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END IS NULL THEN 'bad_weight'
              ELSE 'accepted' END AS status
  FROM parsed)
SELECT source,
       CAST(sum(CASE WHEN pos = 0 THEN 1 ELSE 0 END) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN pos = 0 AND blank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
       CAST(count(*) AS BIGINT) AS records,
       CAST(sum(CASE WHEN status = 'accepted' THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       CAST(sum(CASE WHEN status = 'several_equals' THEN 1 ELSE 0 END) AS BIGINT) AS several_equals,
       CAST(sum(CASE WHEN status = 'bad_weight' THEN 1 ELSE 0 END) AS BIGINT) AS bad_weight,
       CAST(sum(CASE WHEN status = 'incomplete' THEN 1 ELSE 0 END) AS BIGINT) AS incomplete
FROM flagged GROUP BY source
