WITH polls AS (
  SELECT line_ref, response_timestamp AS poll, count(*) AS calls,
    epoch(poll - lag(poll) OVER (PARTITION BY line_ref ORDER BY poll)) > 900 AS after_gap
  FROM raw_calls WHERE is_real_time AND line_ref IS NOT NULL AND poll IS NOT NULL GROUP BY 1, 2
)
SELECT line_ref, min(poll) AS first_poll, max(poll) AS last_poll, sum(calls)::BIGINT AS call_count
FROM (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY line_ref ORDER BY poll) AS gaps
  FROM polls)
GROUP BY line_ref, gaps
