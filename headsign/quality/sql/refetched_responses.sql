SELECT feed, response_id,
  min(response_id) OVER (PARTITION BY feed, document::VARCHAR) AS first_response_id, records
FROM documents
  JOIN (SELECT feed, response_id, count(*)::INT AS records FROM records GROUP BY ALL)
  USING (feed, response_id)
QUALIFY response_id <> first_response_id
