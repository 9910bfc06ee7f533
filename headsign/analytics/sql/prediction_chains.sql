WITH RECURSIVE points AS MATERIALIZED (SELECT row_number() OVER () AS point, * FROM predictions),
links AS (
  SELECT a.point AS earlier, b.point AS later, abs(epoch(b.departure - a.departure)) AS apart
  FROM points a JOIN points b USING (stop_code, line_ref, direction_ref, destination_name)
    JOIN close_polls c ON c.poll = a.poll AND c.next_poll = b.poll
  WHERE apart <= 300
  QUALIFY row_number() OVER (PARTITION BY a.point ORDER BY apart, b.departure) = 1
    AND row_number() OVER (PARTITION BY b.point ORDER BY apart, a.departure) = 1
),
walks AS (
  SELECT point AS head, point AS tail, 1::BIGINT AS polls
  FROM points WHERE point NOT IN (SELECT later FROM links)
  UNION ALL
  SELECT head, later, polls + 1 FROM walks JOIN links ON earlier = tail
)
SELECT a.stop_code, a.line_ref, a.direction_ref, a.destination_name, a.poll AS first_poll,
  a.departure AS first_departure, b.poll AS last_poll, b.departure AS last_departure, polls,
  epoch(b.departure - a.departure) AS drift_seconds
FROM walks JOIN points a ON a.point = head JOIN points b ON b.point = tail
WHERE tail NOT IN (SELECT earlier FROM links)
