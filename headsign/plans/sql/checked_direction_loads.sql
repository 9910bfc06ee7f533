WITH offered AS (
  SELECT response_timestamp, direction_id, count(*) AS versions
  FROM (
    SELECT DISTINCT response_timestamp, direction_id, direction_ref, destination_name,
      destination_short_name, via
    FROM silver_calls)
  GROUP BY ALL
),
polls AS (
  SELECT response_timestamp, sum(versions)::BIGINT AS offered_rows,
    count(*) FILTER (versions > 1) AS conflicting_ids, max(versions) = 1 AS accepted
  FROM offered GROUP BY ALL
)
SELECT *, (
  SELECT count(DISTINCT direction_id) FROM offered JOIN polls earlier USING (response_timestamp)
  WHERE earlier.accepted AND earlier.response_timestamp <= p.response_timestamp) AS dimension_rows
FROM polls p
