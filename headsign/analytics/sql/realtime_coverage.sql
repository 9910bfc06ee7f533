WITH leads AS (
  SELECT DISTINCT * EXCLUDE (id, via), is_real_time::INT AS tracked,
    epoch(expected_departure_time - response_timestamp) AS ahead
  FROM clean_calls
)
SELECT line_ref, response_timestamp::DATE AS poll_date, count(*) AS call_count,
  avg(tracked) AS share_all, avg(tracked) FILTER (ahead < 600) AS share_near,
  avg(tracked) FILTER (ahead >= 600 AND ahead < 1800) AS share_mid,
  avg(tracked) FILTER (ahead >= 1800) AS share_far
FROM leads WHERE ahead >= 0 GROUP BY ALL
