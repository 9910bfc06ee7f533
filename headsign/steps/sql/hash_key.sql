SELECT id, md5(line_ref || '-' || direction_ref || '-' || destination_name) AS direction_id
FROM raw_calls
