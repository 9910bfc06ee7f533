SELECT * FROM raw_calls
