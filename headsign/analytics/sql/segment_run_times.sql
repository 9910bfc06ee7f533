SELECT from_stop, to_stop, count(*) AS hop_count, count(DISTINCT line_ref) AS line_count,
  min(run_seconds) AS min_seconds, quantile_cont(run_seconds, 0.5) AS median_seconds,
  quantile_cont(run_seconds, 0.9) AS p90_seconds
FROM hops WHERE run_seconds > 0 AND run_seconds < 3600 GROUP BY ALL
