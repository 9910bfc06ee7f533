WITH fresh AS (
  SELECT DISTINCT * EXCLUDE id FROM complete_lines l
  WHERE NOT EXISTS (
    SELECT 1 FROM complete_lines e
    WHERE (e.response_timestamp, e.id) < (l.response_timestamp, l.id) AND e.line_ref = l.line_ref
      AND e.line_name = l.line_name AND e.route_type = l.route_type
        AND e.line_hidden = l.line_hidden
      AND e.route_color = l.route_color AND e.route_text_color = l.route_text_color)
),
rejected AS (
  SELECT response_timestamp FROM fresh GROUP BY response_timestamp, line_ref HAVING count(*) > 1
)
SELECT * REPLACE (
  '#' || coalesce(route_color, 'None') AS route_color,
  '#' || coalesce(route_text_color, 'None') AS route_text_color)
FROM fresh ANTI JOIN rejected USING (response_timestamp)
QUALIFY row_number() OVER (PARTITION BY line_ref ORDER BY response_timestamp DESC) = 1
