WITH listings AS (
  SELECT 'line' AS dimension, line_ref AS code, response_timestamp AS poll FROM raw_lines
  UNION SELECT 'stop', stop_code, response_timestamp FROM raw_stops
),
known AS (
  SELECT 'line' AS dimension, line_ref AS code FROM current_lines
  UNION ALL SELECT 'stop', stop_code FROM current_stops
),
uses AS (
  SELECT 'line' AS dimension, line_ref AS code, response_timestamp AS poll FROM raw_calls
  UNION ALL SELECT 'stop', stop_code, response_timestamp FROM raw_calls
)
SELECT * FROM (
  SELECT *,
    (SELECT count(DISTINCT poll) FROM listings l
      WHERE l.dimension = k.dimension AND l.poll > k.last_listed) AS polls_missed,
    (SELECT count(*) FROM uses u
      WHERE u.dimension = k.dimension AND u.code = k.code AND u.poll > k.last_listed) AS calls_since
  FROM (
    SELECT dimension, code, max(poll) AS last_listed
    FROM known JOIN listings USING (dimension, code) GROUP BY ALL) k)
WHERE polls_missed > 0
