SELECT dimension, code, count(*) AS call_count, min(response_timestamp) AS first_seen,
  max(response_timestamp) AS last_seen
FROM (
  SELECT 'stop' AS dimension, stop_code AS code, response_timestamp
  FROM landed_clean_calls ANTI JOIN current_stops USING (stop_code)
  UNION ALL
  SELECT 'line', line_ref, response_timestamp
  FROM landed_clean_calls ANTI JOIN current_lines USING (line_ref))
GROUP BY ALL
