SELECT id, response_timestamp,
  dense_rank() OVER (ORDER BY response_timestamp DESC NULLS FIRST) AS batch_rank
FROM raw_calls
