SELECT route, stop_date, route || '_' || stop_date AS id FROM route_summary
