SELECT id, 'departs_before_arrival' AS problem, line_ref, stop_code,
  epoch(expected_arrival_time - expected_departure_time) AS seconds
FROM raw_calls WHERE expected_departure_time < expected_arrival_time
UNION ALL
SELECT id, 'long_past', line_ref, stop_code, epoch(response_timestamp - expected_departure_time)
FROM raw_calls WHERE expected_departure_time < response_timestamp - INTERVAL 15 MINUTE
UNION ALL
SELECT id, 'far_ahead', line_ref, stop_code, epoch(expected_departure_time - response_timestamp)
FROM raw_calls WHERE expected_departure_time > response_timestamp + INTERVAL 12 HOUR
