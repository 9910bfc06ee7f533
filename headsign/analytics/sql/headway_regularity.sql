WITH gaps AS (
  SELECT *, epoch(departure - lag(departure) OVER (
    PARTITION BY poll, line_ref, direction_ref, stop_code ORDER BY departure)) AS gap
  FROM (SELECT DISTINCT * EXCLUDE destination_name FROM predictions)
  WHERE departure BETWEEN poll AND poll + INTERVAL 1 HOUR
)
SELECT line_ref, direction_ref, stop_code, count(*) AS gap_count, avg(gap) AS mean_gap,
  max(gap) AS max_gap, count(*) FILTER (gap < 120) AS bunched_count,
  sum(gap * gap) / (2 * sum(gap)) AS expected_wait
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
