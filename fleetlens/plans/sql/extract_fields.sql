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
  FROM rd)
SELECT line_id, pos, route, stop_date, vehicle_type, weight_text, parcel_text, weight_group
FROM parsed WHERE NOT several_equals
