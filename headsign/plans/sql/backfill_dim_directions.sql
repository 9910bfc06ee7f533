SELECT direction_id AS id, direction_ref, destination_name, destination_short_name, via,
  response_timestamp
FROM silver_calls c
QUALIFY row_number() OVER (PARTITION BY direction_id
  ORDER BY response_timestamp DESC, c.id DESC) = 1
