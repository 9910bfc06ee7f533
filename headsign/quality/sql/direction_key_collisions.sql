SELECT *, count(*) OVER (PARTITION BY direction_id) AS triple_count
FROM (
  SELECT line_ref, direction_ref, destination_name,
    md5(line_ref || '-' || direction_ref || '-' || destination_name) AS direction_id,
    count(*) AS row_count
  FROM raw_calls GROUP BY ALL)
WHERE direction_id IS NOT NULL
QUALIFY triple_count > 1
