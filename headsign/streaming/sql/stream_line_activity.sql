SELECT time_bucket(INTERVAL 10 MINUTE, response_timestamp) - to_minutes(back) AS window_start,
  line_ref,
  count(*) AS call_count, avg(is_real_time::INT) AS real_time_share
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM clean_calls) GROUP BY ALL
