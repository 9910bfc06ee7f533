WITH stations AS (
  SELECT expected_departure_time::DATE AS departure_date, logical_stop_code, count(*) AS fact_count,
    count(DISTINCT line_ref) AS line_count
  FROM fact_calls JOIN current_stops USING (stop_code) GROUP BY ALL
)
SELECT departure_date,
  (row_number() OVER (PARTITION BY departure_date ORDER BY fact_count DESC, logical_stop_code))::INT
    AS place,
  logical_stop_code, fact_count, line_count,
  fact_count / sum(fact_count) OVER (PARTITION BY departure_date) AS share
FROM stations QUALIFY place <= 10
