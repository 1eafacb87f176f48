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
  SELECT line_id, pos, route, stop_date, vehicle_type, CASE WHEN regexp_full_match(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS weight
  FROM parsed
  WHERE NOT several_equals AND route IS NOT NULL AND stop_date IS NOT NULL
    AND vehicle_type IS NOT NULL AND weight_text IS NOT NULL
    AND CASE WHEN regexp_full_match(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(weight_text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END IS NOT NULL),
days AS (
  SELECT route, stop_date, arg_min(vehicle_type, (line_id, pos)) AS vehicle_type, sum(weight) AS weight
  FROM stops GROUP BY route, stop_date),
minutes_rows AS (
  SELECT route, stop_date, CASE WHEN regexp_full_match(total_time, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(TRY_CAST(regexp_replace(split_part(total_time, chr(58), 1), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS BIGINT) * 60 + TRY_CAST(regexp_replace(split_part(total_time, chr(58), 2), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS BIGINT) AS INTEGER) END AS total_minutes FROM route_summary),
train AS (
  SELECT d.route, d.stop_date, d.vehicle_type, d.weight, s.total_minutes
  FROM days d JOIN minutes_rows s ON d.route = s.route AND d.stop_date = s.stop_date
  WHERE s.total_minutes IS NOT NULL),
m AS (
  SELECT vehicle_type, count(*) AS n, avg(CAST(weight AS DOUBLE)) AS mx, avg(CAST(total_minutes AS DOUBLE)) AS my,
         stddev_pop(CAST(weight AS DOUBLE)) AS sx, stddev_pop(CAST(total_minutes AS DOUBLE)) AS sy,
         covar_pop(CAST(weight AS DOUBLE), CAST(total_minutes AS DOUBLE)) AS c
  FROM train GROUP BY vehicle_type),
b AS (
  SELECT *, CASE WHEN sx = 0 OR sy = 0 THEN 0.0
                 ELSE sign(c) * greatest(abs(c) / sx - 0.24, 0.0) / (sx * (1 + 0.06 / sy)) END AS slope
  FROM m),
e AS (SELECT *, greatest(sy * sy - 2 * slope * c + slope * slope * sx * sx, 0.0) AS mse FROM b),
models AS (
  SELECT vehicle_type, CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept, sqrt(mse) AS rmse,
         CASE WHEN sy = 0 THEN NULL ELSE 1 - mse / (sy * sy) END AS r2
  FROM e)
SELECT d.route, d.stop_date, d.vehicle_type, d.weight, m.intercept + m.slope * d.weight AS estimated_minutes
FROM days d LEFT JOIN models m ON d.vehicle_type = m.vehicle_type
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.route = d.route AND t.stop_date = d.stop_date)
