SELECT route, stop_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (m, total_distance, total_weight, total_time, total_price)) AS BIGINT) AS versions
FROM route_summary WHERE route IS NOT NULL AND stop_date IS NOT NULL
GROUP BY route, stop_date HAVING count(*) >= 2
