SELECT date_trunc('hour', received_at) AS hour_start, sum(copies)::BIGINT AS landed,
  count(*) AS responses, count(*) FILTER (document IS NULL) AS malformed,
  count(*) FILTER (document IS NOT NULL AND calls IS NULL) AS without_calls,
  coalesce(sum(calls), 0)::BIGINT AS call_count
FROM documents
  JOIN (SELECT response_id, count(*) AS copies FROM timetable_responses
    GROUP BY 1) USING (response_id)
  LEFT JOIN (SELECT response_id, count(*) AS calls FROM landed_calls GROUP BY 1) USING (response_id)
WHERE feed = 'timetable'
GROUP BY 1
