SELECT DISTINCT md5(line_ref || '-' || direction_ref || '-' || destination_name)
  AS id, direction_ref,
  destination_name, destination_short_name, via, response_timestamp
FROM clean_calls
