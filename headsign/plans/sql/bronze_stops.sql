WITH ordered AS (
  SELECT row_number() OVER (ORDER BY response_id, record_no) AS place,
    * EXCLUDE (response_id, record_no)
  FROM landed_stops
),
earlier AS (SELECT * FROM ordered UNION ALL SELECT 0, * EXCLUDE id FROM raw_stops)
SELECT * EXCLUDE place FROM ordered s
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e
  WHERE e.place < s.place AND e.stop_point_ref = s.stop_point_ref AND e.stop_name = s.stop_name
    AND e.longitude = s.longitude AND e.latitude = s.latitude AND e.stop_code = s.stop_code
    AND e.logical_stop_code = s.logical_stop_code AND e.is_flexhop_stop = s.is_flexhop_stop
    AND e.response_timestamp = s.response_timestamp)
