WITH ordered AS (
  SELECT row_number() OVER (ORDER BY response_timestamp NULLS LAST, response_id, record_no)
    AS place,
    * EXCLUDE (response_id, record_no)
  FROM landed_lines
),
earlier AS (SELECT * FROM ordered UNION ALL SELECT 0, * EXCLUDE id FROM raw_lines)
SELECT * EXCLUDE place FROM ordered l
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e
  WHERE e.place < l.place AND e.line_ref = l.line_ref AND e.line_name = l.line_name
    AND e.route_type = l.route_type AND e.route_color = l.route_color
    AND e.route_text_color = l.route_text_color AND e.line_hidden = l.line_hidden)
