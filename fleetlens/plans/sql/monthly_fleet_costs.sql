WITH recs AS (
  SELECT line_id, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS record
  FROM (SELECT line_id, 
               string_split(CASE WHEN length(value) >= 4 THEN substring(value, 3, length(value) - 4) ELSE '' END, '}}{{') AS parts
        FROM stop_log)),
flds AS (
  SELECT line_id, pos, f, list_position(list_transform(f, lambda t: (length(t) - length(replace(t, '=', ''))) <> 1), true) AS b
  FROM (SELECT line_id, pos, string_split(record, '}{') AS f FROM recs)),
rd AS (
  SELECT line_id, pos,
         COALESCE(b IS NOT NULL AND (length(f[b]) - length(replace(f[b], '=', ''))) >= 2, false) AS several_equals,
         CASE WHEN b IS NULL THEN f ELSE f[1:b - 1] END AS kept
  FROM flds),
parsed AS (
  SELECT line_id, pos, several_equals,
         substring(list_filter(kept, lambda t: starts_with(t, 'marsrutas='))[-1], 11) AS route,
         substring(list_filter(kept, lambda t: starts_with(t, 'sustojimo data='))[-1], 16) AS stop_date,
         substring(list_filter(kept, lambda t: starts_with(t, 'Masinos tipas='))[-1], 15) AS vehicle_type,
         substring(list_filter(kept, lambda t: starts_with(t, 'svoris='))[-1], 8) AS weight_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'siuntu skaicius='))[-1], 17) AS parcel_text,
         substring(list_filter(kept, lambda t: starts_with(t, 'svorio grupe='))[-1], 14) AS weight_group
  FROM rd),
stops AS (
  SELECT line_id, pos, route, stop_date, vehicle_type, CASE WHEN regexp_full_match(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS weight, CASE WHEN regexp_full_match(regexp_replace(parcel_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(parcel_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS BIGINT) END AS parcel_count
  FROM parsed
  WHERE NOT several_equals AND route IS NOT NULL AND stop_date IS NOT NULL AND vehicle_type IS NOT NULL),
days AS (
  SELECT route, stop_date, arg_min(vehicle_type, (line_id, pos)) AS vehicle_type, count(*) AS stops,
         sum(weight) AS weight, CAST(sum(parcel_count) AS BIGINT) AS parcel_count
  FROM stops GROUP BY route, stop_date),
newest AS (
  SELECT * FROM summary_deliveries
  QUALIFY row_number() OVER (PARTITION BY route, stop_date ORDER BY line_id DESC) = 1),
facts AS (
  SELECT d.*, CASE WHEN regexp_full_match(regexp_replace(n.total_distance, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(n.total_distance, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS total_distance, CASE WHEN regexp_full_match(regexp_replace(n.total_weight, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(n.total_weight, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS total_weight,
         CASE WHEN regexp_full_match(n.total_time, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(TRY_CAST(regexp_replace(split_part(n.total_time, chr(58), 1), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS BIGINT) * 60 + TRY_CAST(regexp_replace(split_part(n.total_time, chr(58), 2), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS BIGINT) AS INTEGER) END AS total_minutes, CASE WHEN regexp_full_match(regexp_replace(n.total_price, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(n.total_price, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS total_price
  FROM days d LEFT JOIN newest n ON d.route = n.route AND d.stop_date = n.stop_date),
dated AS (SELECT *, CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN left(stop_date, 7) END AS month FROM facts)
SELECT CASE grouping(month, vehicle_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'all' END AS level, month, vehicle_type,
       count(*) AS route_days, count(total_price) AS priced_days, sum(total_price) AS price,
       sum(total_price) FILTER (parcel_count IS NOT NULL) / nullif(sum(parcel_count) FILTER (total_price IS NOT NULL), 0) AS price_per_parcel,
       sum(total_price) FILTER (weight IS NOT NULL) / nullif(sum(weight) FILTER (total_price IS NOT NULL), 0) AS price_per_kg,
       sum(total_price) FILTER (total_minutes IS NOT NULL) / nullif(sum(total_minutes) FILTER (total_price IS NOT NULL), 0) AS price_per_minute,
       sum(total_price) FILTER (total_distance IS NOT NULL) / nullif(sum(total_distance) FILTER (total_price IS NOT NULL), 0) AS price_per_distance
FROM dated GROUP BY ROLLUP (month, vehicle_type) HAVING count(*) > 0
