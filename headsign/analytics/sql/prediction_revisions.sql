WITH shifts AS (
  SELECT line_ref, (
    SELECT epoch(n.departure - p.departure) AS shift FROM predictions n
    WHERE n.poll = c.next_poll AND n.stop_code = p.stop_code AND n.line_ref = p.line_ref
      AND n.direction_ref = p.direction_ref AND n.destination_name = p.destination_name
      AND abs(shift) <= 300
    ORDER BY abs(shift), shift LIMIT 1) AS shift
  FROM predictions p JOIN close_polls c USING (poll)
)
SELECT line_ref, count(*) AS considered, count(shift) AS matched,
  count(*) FILTER (shift <> 0) AS revised, avg(shift) AS mean_shift,
    max(abs(shift)) AS max_abs_shift
FROM shifts GROUP BY ALL
