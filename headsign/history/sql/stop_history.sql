WITH marked AS (
  SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER timeline AS changed
  FROM (
    SELECT *, (logical_stop_code, stop_name, stop_point_ref, longitude, latitude, is_flexhop_stop)
      AS attributes
    FROM stop_descriptions)
  WINDOW timeline AS (PARTITION BY stop_code ORDER BY response_timestamp)
),
versions AS (
  SELECT stop_code, version, logical_stop_code, stop_name, stop_point_ref, longitude, latitude,
    is_flexhop_stop, min(response_timestamp) AS valid_from, count(*) AS polls
  FROM (
    SELECT *,
      (sum(changed::INT) OVER (PARTITION BY stop_code ORDER BY response_timestamp))::INT AS version
    FROM marked)
  GROUP BY ALL
)
SELECT * EXCLUDE polls, lead(valid_from) OVER (PARTITION BY stop_code ORDER BY version) AS valid_to,
  polls
FROM versions
