SELECT response_id, received_at, document IS NOT NULL AS well_formed,
  json_array_length(nullif(document -> '$.ServiceDelivery.EstimatedTimetableDelivery', 'null'))::INT
    AS deliveries,
  (SELECT count(*) FROM landed_calls c WHERE c.response_id = d.response_id)::INT AS calls
FROM documents d WHERE feed = 'timetable'
