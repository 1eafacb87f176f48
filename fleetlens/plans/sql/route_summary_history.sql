WITH marked AS (
  SELECT *, row_number() OVER w AS n,
         (m, total_distance, total_weight, total_time, total_price) AS cells,
         lag((m, total_distance, total_weight, total_time, total_price)) OVER w AS before
  FROM summary_deliveries WHERE route IS NOT NULL AND stop_date IS NOT NULL
  WINDOW w AS (PARTITION BY route, stop_date ORDER BY line_id)),
started AS (SELECT * FROM marked WHERE n = 1 OR cells IS DISTINCT FROM before)
SELECT route, stop_date, CAST(row_number() OVER w AS INTEGER) AS version, m, total_distance, total_weight, total_time, total_price,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM started WINDOW w AS (PARTITION BY route, stop_date ORDER BY line_id)
