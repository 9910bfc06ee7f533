WITH visits AS (
  SELECT * FROM landed_calls WHERE stop_code IS NOT NULL
  QUALIFY stop_code IS DISTINCT FROM lag(stop_code) OVER (
    PARTITION BY response_id, journey_no ORDER BY call_no)
),
patterns AS (
  SELECT line_ref, direction_ref, destination_name, stops, count(*) AS pattern_count
  FROM (
    SELECT response_id, journey_no, list(stop_code ORDER BY call_no) AS stops FROM visits
    GROUP BY ALL)
    JOIN (
      SELECT response_id, journey_no, line_ref, direction_ref,
        first(destination_name ORDER BY call_no) AS destination_name
      FROM landed_calls WHERE line_ref || direction_ref || destination_name IS NOT NULL
      GROUP BY ALL) USING (response_id, journey_no)
  GROUP BY ALL
)
SELECT * EXCLUDE pattern_count, (sum(pattern_count) OVER route)::BIGINT AS journey_count,
  pattern_count
FROM patterns
WINDOW route AS (PARTITION BY line_ref, direction_ref, destination_name)
QUALIFY row_number() OVER (route ORDER BY len(stops) DESC, pattern_count DESC, stops) = 1
