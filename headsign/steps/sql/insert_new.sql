SELECT response_id, record_no - 1 AS record_index, * EXCLUDE (response_id, record_no)
FROM landed_lines ANTI JOIN raw_lines
  USING (line_ref, line_name, route_type, route_color, route_text_color, line_hidden)
QUALIFY line_ref || line_name || route_type || route_color || route_text_color || line_hidden
  IS NULL
  OR row_number() OVER (
    PARTITION BY line_ref, line_name, route_type, route_color, route_text_color, line_hidden
    ORDER BY response_id, record_no) = 1
