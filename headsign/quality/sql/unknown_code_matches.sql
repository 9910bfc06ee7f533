WITH codes AS (
  SELECT *, regexp_replace(trim(lower(nfc_normalize(code)), ' '), ' +', ' ', 'g') AS folded
  FROM (
    SELECT 'stop' AS dimension, stop_code AS code, NULL AS call_count FROM current_stops
    UNION ALL SELECT 'line', line_ref, NULL FROM current_lines
    UNION ALL
    SELECT 'stop', stop_code, count(*)
    FROM clean_calls ANTI JOIN current_stops USING (stop_code) GROUP BY ALL
    UNION ALL
    SELECT 'line', line_ref, count(*)
    FROM clean_calls ANTI JOIN current_lines USING (line_ref) GROUP BY ALL)
)
SELECT dimension, used.code, min(known.code) AS known_code, count(known.code) AS candidates,
  used.call_count
FROM codes used LEFT JOIN (FROM codes WHERE call_count IS NULL) known USING (dimension, folded)
WHERE used.call_count IS NOT NULL
GROUP BY ALL
