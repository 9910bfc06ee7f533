WITH polls AS (
  SELECT poll, lead(poll) OVER (ORDER BY poll) AS next_poll
  FROM (SELECT DISTINCT response_timestamp AS poll FROM raw_calls WHERE poll IS NOT NULL)
)
SELECT id, stop_code, line_ref, direction_ref, destination_name, expected_departure_time,
  is_real_time, response_timestamp
FROM clean_calls JOIN polls ON poll = response_timestamp
WHERE expected_departure_time >= poll AND (next_poll IS NULL OR expected_departure_time < next_poll)
QUALIFY row_number() OVER (
  PARTITION BY stop_code, line_ref, direction_ref, destination_name, expected_departure_time
  ORDER BY id) = 1
