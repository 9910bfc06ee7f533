SELECT c.id, c.stop_code, c.response_timestamp, s.stop_name, s.logical_stop_code, s.longitude,
  s.latitude, s.response_timestamp AS described_at
FROM clean_calls c ASOF LEFT JOIN stop_descriptions s
  ON c.stop_code = s.stop_code AND c.response_timestamp >= s.response_timestamp
