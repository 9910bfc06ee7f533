WITH served AS (
  SELECT *, count(*) OVER (PARTITION BY line_ref) AS stations
  FROM (
    SELECT DISTINCT line_ref, logical_stop_code
    FROM clean_calls JOIN current_stops USING (stop_code))
)
SELECT a.line_ref AS line_a, b.line_ref AS line_b, a.stations AS stations_a,
  b.stations AS stations_b,
  count(*) AS shared_stations, count(*) / (a.stations + b.stations - count(*)) AS overlap
FROM served a JOIN served b USING (logical_stop_code)
WHERE a.line_ref < b.line_ref
GROUP BY 1, 2, 3, 4 HAVING overlap >= 0.25
