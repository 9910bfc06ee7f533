SELECT * FROM raw_stops WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(longitude)
  AND NOT isnan(latitude)
