SELECT stop_a, stop_b, metres, a.logical_stop_code = b.logical_stop_code AS same_station
FROM stop_distances JOIN located_stops a ON a.stop_code = stop_a
  JOIN located_stops b ON b.stop_code = stop_b
WHERE stop_a < stop_b AND metres <= 400
