SELECT id, '#' || coalesce(route_color, 'None') AS route_color,
  '#' || coalesce(route_text_color, 'None') AS route_text_color
FROM raw_lines
