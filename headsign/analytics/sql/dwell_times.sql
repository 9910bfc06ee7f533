WITH dwells AS (
  SELECT stop_code, epoch(expected_departure_time - expected_arrival_time) AS seconds,
    if(seconds >= 0, seconds, NULL) AS dwell
  FROM silver_calls
)
SELECT stop_code, count(dwell) AS call_count, count(*) - count(dwell) AS negative_count,
  avg(dwell) AS mean_dwell, quantile_cont(dwell, 0.5) AS median_dwell,
  quantile_cont(dwell, 0.9) AS p90_dwell
FROM dwells GROUP BY ALL
