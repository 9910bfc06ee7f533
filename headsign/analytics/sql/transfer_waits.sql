WITH calls AS (
  SELECT c.*, logical_stop_code FROM clean_calls c JOIN current_stops USING (stop_code)
),
waits AS (
  SELECT logical_stop_code, response_timestamp, a.line_ref AS from_line, a.expected_arrival_time,
    b.line_ref AS to_line, min(epoch(b.expected_departure_time - a.expected_arrival_time)) AS wait
  FROM calls a JOIN calls b USING (logical_stop_code, response_timestamp)
  WHERE a.line_ref <> b.line_ref
    AND epoch(b.expected_departure_time - a.expected_arrival_time) BETWEEN 120 AND 1800
  GROUP BY ALL
)
SELECT logical_stop_code, from_line, to_line, count(*) AS connections, min(wait) AS min_wait,
  avg(wait) AS mean_wait
FROM waits GROUP BY ALL
