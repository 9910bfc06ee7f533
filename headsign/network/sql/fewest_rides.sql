WITH RECURSIVE served AS (
  SELECT DISTINCT stop_code, line_ref, direction_ref, destination_name FROM clean_calls
),
hub AS (SELECT stop_code FROM clean_calls GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
best(stop_code, rides) USING KEY (stop_code) AS (
  SELECT stop_code, 0 FROM hub
  UNION ALL
  SELECT DISTINCT b.stop_code, rides + 1
  FROM best JOIN served a USING (stop_code)
    JOIN served b USING (line_ref, direction_ref, destination_name)
  WHERE b.stop_code NOT IN (SELECT stop_code FROM recurring.best)
)
SELECT DISTINCT stop_code, (FROM hub) AS origin, rides FROM served LEFT JOIN best USING (stop_code)
