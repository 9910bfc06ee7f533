WITH judged AS (
  SELECT response_timestamp,
    CASE WHEN is_check_out IS NOT TRUE THEN 'not_checked_out'
      WHEN id NOT IN (SELECT id FROM clean_calls) THEN 'incomplete'
      WHEN id NOT IN (SELECT id FROM silver_calls) THEN 'repeated'
      WHEN stop_code NOT IN (SELECT stop_code FROM current_stops) THEN 'unknown_stop'
      WHEN line_ref NOT IN (SELECT line_ref FROM current_lines) THEN 'unknown_line'
      ELSE 'fact' END AS outcome
  FROM raw_calls
)
SELECT response_timestamp, count(*) AS bronze_rows,
  count(*) FILTER (outcome = 'not_checked_out') AS not_checked_out,
  count(*) FILTER (outcome = 'incomplete') AS incomplete,
  count(*) FILTER (outcome = 'repeated') AS repeated,
  count(*) FILTER (outcome = 'unknown_stop') AS unknown_stop,
  count(*) FILTER (outcome = 'unknown_line') AS unknown_line,
  count(*) FILTER (outcome = 'fact') AS facts
FROM judged GROUP BY 1
