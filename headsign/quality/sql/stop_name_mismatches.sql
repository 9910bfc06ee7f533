SELECT stop_code, stop_point_name, stop_name,
  if(regexp_replace(trim(lower(nfc_normalize(stop_point_name)), ' '), ' +', ' ', 'g')
    = regexp_replace(trim(lower(nfc_normalize(stop_name)), ' '), ' +', ' ', 'g'),
    'cosmetic', 'different') AS kind,
  count(*) AS row_count
FROM raw_calls JOIN current_stops USING (stop_code)
WHERE stop_point_name <> stop_name
GROUP BY ALL
