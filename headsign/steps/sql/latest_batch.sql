SELECT * FROM raw_calls QUALIFY rank() OVER (ORDER BY response_timestamp DESC NULLS FIRST) = 1
