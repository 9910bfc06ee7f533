SELECT id, response_timestamp, row_number() OVER (ORDER BY response_timestamp, id) AS silver_id
FROM silver_calls
