WITH RECURSIVE usable AS (
  SELECT * FROM hops
  WHERE run_seconds > 0 AND response_timestamp = (SELECT max(response_timestamp) FROM landed_calls)
),
hub AS (
  SELECT from_stop, response_timestamp FROM usable GROUP BY 1, 2
  ORDER BY count(DISTINCT to_stop) DESC, 1 LIMIT 1
),
visits(stop_code, arrived) AS (
  FROM hub
  UNION
  SELECT to_stop, arrival_time FROM visits JOIN usable ON from_stop = stop_code
    AND departure_time >= arrived
)
SELECT stop_code, (SELECT from_stop FROM hub) AS origin, min(arrived) AS arrival_time
FROM visits GROUP BY stop_code
