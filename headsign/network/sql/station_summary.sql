WITH named AS (
  SELECT *, count(*) OVER (PARTITION BY logical_stop_code, stop_name) AS namesakes
  FROM current_stops
),
lines AS (
  SELECT logical_stop_code, list_sort(list(DISTINCT line_ref)) AS line_refs
  FROM clean_calls JOIN current_stops USING (stop_code) GROUP BY ALL
)
SELECT logical_stop_code, first(stop_name ORDER BY namesakes DESC, stop_name) AS station_name,
  count(*) AS stop_count, avg(longitude) AS longitude, avg(latitude) AS latitude,
  bool_or(is_flexhop_stop) AS on_demand, coalesce(first(line_refs), []) AS line_refs
FROM named LEFT JOIN lines USING (logical_stop_code) GROUP BY ALL
