SELECT id, expected_departure_time, stop_code, stop_name, line_ref, line_name
FROM raw_calls JOIN current_stops USING (stop_code) JOIN current_lines USING (line_ref)
