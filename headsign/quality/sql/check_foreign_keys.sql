WITH newest AS (
  SELECT direction_id FROM silver_calls QUALIFY response_timestamp = max(response_timestamp) OVER ()
)
SELECT id AS call_id, 'stop' AS dimension, stop_code AS missing_key
FROM silver_calls ANTI JOIN current_stops USING (stop_code)
UNION ALL
SELECT id, 'line', line_ref FROM silver_calls ANTI JOIN current_lines USING (line_ref)
UNION ALL
SELECT id, 'direction', direction_id FROM silver_calls ANTI JOIN newest USING (direction_id)
