SELECT line_ref, hour(departure_time)::INT AS hour_of_day, count(*) AS hop_count,
  sum(metres) AS total_metres, sum(run_seconds) AS total_seconds,
  3.6 * sum(metres) / sum(run_seconds) AS speed_kmh
FROM hops JOIN stop_distances ON stop_a = from_stop AND stop_b = to_stop
WHERE run_seconds > 0 AND run_seconds < 3600 AND line_ref IS NOT NULL
GROUP BY ALL
