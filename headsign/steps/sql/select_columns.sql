SELECT stop_code, logical_stop_code, stop_name, stop_point_ref, longitude, latitude,
  is_flexhop_stop,
  response_timestamp
FROM raw_stops
