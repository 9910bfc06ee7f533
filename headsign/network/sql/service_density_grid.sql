SELECT floor(longitude * 100)::INT AS cell_x, floor(latitude * 100)::INT AS cell_y,
  count(DISTINCT s.stop_code) AS stop_count, count(DISTINCT c.stop_code) AS served_stops,
  count(c.id) AS call_count, count(DISTINCT line_ref) AS line_count
FROM located_stops s LEFT JOIN silver_calls c ON c.stop_code = s.stop_code GROUP BY ALL
