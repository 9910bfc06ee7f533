SELECT * FROM raw_calls WHERE is_check_out
