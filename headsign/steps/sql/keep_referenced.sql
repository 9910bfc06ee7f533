SELECT * FROM raw_calls SEMI JOIN current_stops USING (stop_code)
  SEMI JOIN current_lines USING (line_ref)
