WITH ordered AS (
  SELECT row_number() OVER (
      ORDER BY response_timestamp NULLS LAST, response_id, journey_no, call_no) AS place,
    * EXCLUDE (response_id, journey_no, call_no)
  FROM landed_calls
),
earlier AS (SELECT * FROM ordered UNION ALL SELECT 0, * EXCLUDE id FROM raw_calls)
SELECT (SELECT coalesce(max(id), 0) FROM raw_calls) + row_number() OVER (ORDER BY place) AS id,
  * EXCLUDE place
FROM ordered c
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e
  WHERE e.place < c.place AND e.stop_code = c.stop_code AND e.stop_point_name = c.stop_point_name
    AND e.destination_name = c.destination_name
    AND e.destination_short_name = c.destination_short_name
    AND e.expected_departure_time = c.expected_departure_time
    AND e.expected_arrival_time = c.expected_arrival_time
    AND e.is_real_time = c.is_real_time AND e.is_check_out = c.is_check_out
    AND e.line_ref = c.line_ref AND e.direction_ref = c.direction_ref)
