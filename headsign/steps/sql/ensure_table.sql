SELECT * FROM raw_stops
