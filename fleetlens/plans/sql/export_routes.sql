SELECT total_weight, total_price, route || '_' || stop_date AS "ID" FROM route_summary
