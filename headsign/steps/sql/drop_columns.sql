SELECT * EXCLUDE id FROM raw_calls
