WITH spans AS (
  SELECT DISTINCT line_ref, response_timestamp, direction_ref,
    min(least(expected_arrival_time, expected_departure_time)) AS starts,
    max(greatest(expected_arrival_time, expected_departure_time)) AS ends
  FROM landed_calls
  GROUP BY response_id, journey_no, line_ref, response_timestamp, direction_ref
  HAVING starts < ends
),
moments AS (SELECT DISTINCT line_ref, response_timestamp, starts AS peak_at FROM spans)
SELECT line_ref, count(*) AS vehicles, response_timestamp, peak_at
FROM moments JOIN spans USING (line_ref, response_timestamp)
WHERE starts <= peak_at AND peak_at < ends
GROUP BY line_ref, response_timestamp, peak_at
QUALIFY row_number() OVER (PARTITION BY line_ref
  ORDER BY vehicles DESC, response_timestamp, peak_at) = 1
