SELECT (4 - bit_count(grouping(route_type, line_ref, departure_date, departure_hour)))::INT
  AS depth,
  route_type, line_ref, departure_date, departure_hour, count(*) AS fact_count,
  count(DISTINCT stop_code) AS stop_count, count(*) FILTER (is_real_time) AS real_time_count
FROM (
  SELECT *, expected_departure_time::DATE AS departure_date,
    hour(expected_departure_time)::INT AS departure_hour
  FROM fact_calls JOIN current_lines USING (line_ref))
GROUP BY ROLLUP (route_type, line_ref, departure_date, departure_hour)
HAVING count(*) > 0
