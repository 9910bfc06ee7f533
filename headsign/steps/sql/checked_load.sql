WITH history AS (
  SELECT count(*) AS offered_rows,
    count(*) = (SELECT count(DISTINCT line_ref) FROM complete_lines) AS accepted
  FROM raw_lines
),
stored AS (SELECT count(*) AS stored_rows FROM current_lines)
SELECT 'current lines' AS batch, stored_rows AS offered_rows, true AS accepted, stored_rows
FROM stored
UNION ALL
SELECT 'uncleaned history', offered_rows, accepted, (FROM stored) FROM history
