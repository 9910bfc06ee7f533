SELECT id, line_ref || '-' || direction_ref || '-' || destination_name AS route FROM raw_calls
