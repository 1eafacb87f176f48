WITH marked AS (
  SELECT *, row_number() OVER w AS n,
         (m, total_distance, total_weight, total_time, total_price) AS cells,
         lag((m, total_distance, total_weight, total_time, total_price)) OVER w AS before
  FROM summary_deliveries WHERE route IS NOT NULL AND stop_date IS NOT NULL
  WINDOW w AS (PARTITION BY route, stop_date ORDER BY line_id)),
started AS (SELECT * FROM marked WHERE n = 1 OR cells IS DISTINCT FROM before),
versions AS (SELECT route, stop_date, row_number() OVER (PARTITION BY route, stop_date ORDER BY line_id) AS version, received_at, CASE WHEN regexp_full_match(regexp_replace(total_price, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_price, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS price FROM started),
months AS (SELECT DISTINCT strftime(received_at, '%Y-%m') AS month FROM versions),
-- The newest version known at the end of each month, for every route-day and month.
ends AS (
  SELECT v.route, v.stop_date, m.month, arg_max(struct_pack(price := v.price), v.version).price AS price
  FROM months m JOIN versions v ON strftime(v.received_at, '%Y-%m') <= m.month GROUP BY ALL),
pairs AS (SELECT *, lag(price) OVER (PARTITION BY route, stop_date ORDER BY month) AS before FROM ends),
sums AS (
  SELECT month, route, count(*) FILTER (before IS NULL AND price IS NOT NULL) AS new_days,
         coalesce(sum(price) FILTER (before IS NULL), 0) AS new_price,
         count(*) FILTER (before IS NOT NULL AND before IS DISTINCT FROM price) AS changed_days,
         coalesce(sum(before) FILTER (before IS DISTINCT FROM price), 0) AS old_price,
         coalesce(sum(price) FILTER (before IS NOT NULL AND before IS DISTINCT FROM price), 0) AS changed_price
  FROM pairs GROUP BY month, route)
SELECT *, round(new_price + changed_price - old_price, 2) AS amount FROM sums WHERE new_days > 0 OR changed_days > 0
