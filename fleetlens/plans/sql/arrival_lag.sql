WITH recs AS (
  SELECT line_id, received_at, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS record
  FROM (SELECT line_id, received_at, 
               string_split(CASE WHEN length(value) >= 4 THEN substring(value, 3, length(value) - 4) ELSE '' END, '}}{{') AS parts
        FROM stop_log)),
flds AS (
  SELECT line_id, received_at, pos, f, list_position(list_transform(f, lambda t: (length(t) - length(replace(t, '=', ''))) <> 1), true) AS b
  FROM (SELECT line_id, received_at, pos, string_split(record, '}{') AS f FROM recs)),
rd AS (
  SELECT line_id, received_at, pos,
         COALESCE(b IS NOT NULL AND (length(f[b]) - length(replace(f[b], '=', ''))) >= 2, false) AS several_equals,
         CASE WHEN b IS NULL THEN f ELSE f[1:b - 1] END AS kept
  FROM flds),
parsed AS (
  SELECT line_id, received_at, pos, several_equals,
         substring(list_filter(kept, lambda t: starts_with(t, 'marsrutas='))[-1], 11) AS route,
         substring(list_filter(kept, lambda t: starts_with(t, 'sustojimo data='))[-1], 16) AS stop_date,
         substring(list_filter(kept, lambda t: starts_with(t, 'Masinos tipas='))[-1], 15) AS vehicle_type,
         substring(list_filter(kept, lambda t: starts_with(t, 'svoris='))[-1], 8) AS weight_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'siuntu skaicius='))[-1], 17) AS parcel_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'svorio grupe='))[-1], 14) AS weight_group
  FROM rd),
stops AS (
  SELECT line_id, received_at, stop_date FROM parsed
  WHERE NOT several_equals AND route IS NOT NULL AND stop_date IS NOT NULL
    AND vehicle_type IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END IS NOT NULL)
SELECT CAST(CAST(received_at AS DATE)
            - CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(stop_date AS DATE) END
            AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM stops GROUP BY 1
