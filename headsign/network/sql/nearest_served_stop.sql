WITH served AS (SELECT stop_code FROM located_stops SEMI JOIN clean_calls USING (stop_code))
SELECT stop_code, is_flexhop_stop, stop_b AS nearest_stop, metres
FROM located_stops ANTI JOIN served USING (stop_code)
  LEFT JOIN (FROM stop_distances WHERE stop_b IN (FROM served)) ON stop_a = stop_code
QUALIFY row_number() OVER (PARTITION BY stop_code ORDER BY metres, stop_b) = 1
