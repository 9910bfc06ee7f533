SELECT * FROM landed_calls
