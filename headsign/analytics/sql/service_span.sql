SELECT stop_code, line_ref, (expected_departure_time - INTERVAL 4 HOUR)::DATE AS service_date,
  min(expected_departure_time) AS first_departure, max(expected_departure_time) AS last_departure,
  first(destination_name ORDER BY expected_departure_time DESC, destination_name)
    AS last_destination
FROM clean_calls GROUP BY ALL
