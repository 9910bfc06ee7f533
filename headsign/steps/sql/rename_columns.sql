SELECT response_id, polled AS response_timestamp, l.line_ref, line_name, route_type, route_color,
  route_text_color, line_hidden
FROM landed_lines l JOIN records USING (response_id, record_no) WHERE feed = 'lines'
