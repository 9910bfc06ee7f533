SELECT DISTINCT * EXCLUDE id FROM raw_calls
