SELECT *, count(*) OVER same AS times_seen, max(response_timestamp) OVER same AS last_seen
FROM raw_calls
WINDOW same AS (
  PARTITION BY stop_code, stop_point_name, destination_name, destination_short_name,
    expected_departure_time, expected_arrival_time, is_real_time, is_check_out, line_ref,
    direction_ref)
QUALIFY row_number() OVER (same ORDER BY response_timestamp NULLS LAST, id) = 1
