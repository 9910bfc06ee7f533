SELECT 'raw_lines' AS table_name, response_timestamp, line_ref AS key_value, count(*) AS row_count,
  count(DISTINCT (line_name, route_type, route_color, route_text_color, line_hidden))
    AS version_count
FROM raw_lines WHERE line_ref IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_stops', response_timestamp, stop_code, count(*),
  count(DISTINCT (stop_point_ref, stop_name, longitude, latitude, logical_stop_code,
    is_flexhop_stop))
FROM raw_stops WHERE stop_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
