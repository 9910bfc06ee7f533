SELECT c.id AS call_id, expected_departure_time, destination_name, stop_code, stop_name,
  logical_stop_code, longitude, latitude, s.response_timestamp AS stop_seen_at, line_ref, line_name,
  route_type, route_color, l.response_timestamp AS line_seen_at
FROM silver_calls c JOIN current_stops s USING (stop_code) JOIN current_lines l USING (line_ref)
