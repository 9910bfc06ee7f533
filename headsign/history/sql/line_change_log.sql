WITH polled AS (
  SELECT * FROM complete_lines
  QUALIFY row_number() OVER (PARTITION BY response_timestamp, line_ref ORDER BY id DESC) = 1
),
cells AS (
  SELECT line_ref, response_timestamp AS changed_at,
    unnest(['line_name', 'route_type', 'route_color', 'route_text_color', 'line_hidden'])
      AS column_name,
    unnest([line_name, route_type, route_color, route_text_color, line_hidden::VARCHAR])
      AS new_value
  FROM polled
)
SELECT line_ref, changed_at, column_name, lag(new_value) OVER timeline AS old_value, new_value
FROM cells
WINDOW timeline AS (PARTITION BY line_ref, column_name ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
