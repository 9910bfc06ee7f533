WITH RECURSIVE links AS (
  SELECT * FROM stop_distances
  WHERE metres <= 200 AND stop_a IN (SELECT stop_code FROM located_stops)
    AND stop_b IN (SELECT stop_code FROM located_stops)
),
reach AS (
  SELECT stop_code, stop_code AS reached FROM located_stops
  UNION
  SELECT stop_code, stop_b FROM reach JOIN links ON stop_a = reached
)
SELECT stop_code, cluster_id, count(*) OVER area AS stop_count,
  count(DISTINCT logical_stop_code) OVER area AS station_count
FROM (SELECT stop_code, min(reached) AS cluster_id FROM reach GROUP BY ALL)
  JOIN located_stops USING (stop_code)
WINDOW area AS (PARTITION BY cluster_id)
