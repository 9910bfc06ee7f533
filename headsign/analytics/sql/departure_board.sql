WITH departures AS (
  SELECT stop_code, stop_name, line_ref, destination_name, expected_departure_time,
    bool_or(is_real_time) AS is_real_time,
    floor(epoch(expected_departure_time - c.response_timestamp) / 60)::BIGINT AS minutes_away
  FROM clean_calls c JOIN current_stops USING (stop_code)
  WHERE c.response_timestamp = (SELECT max(response_timestamp) FROM clean_calls)
    AND expected_departure_time >= c.response_timestamp
  GROUP BY ALL
)
SELECT stop_code,
  (row_number() OVER (
    PARTITION BY stop_code ORDER BY expected_departure_time, line_ref,
      destination_name))::INT AS slot,
  * EXCLUDE stop_code
FROM departures QUALIFY slot <= 3
