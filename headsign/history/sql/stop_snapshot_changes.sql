WITH polls AS (
  SELECT poll, lag(poll) OVER (ORDER BY poll) AS previous_poll
  FROM (SELECT DISTINCT response_timestamp AS poll FROM raw_stops WHERE poll IS NOT NULL)
  QUALIFY previous_poll IS NOT NULL
),
listed AS (
  SELECT * REPLACE (
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(latitude), NULL, latitude) AS latitude)
  FROM last_stop_rows WHERE stop_code IS NOT NULL
),
compared AS (
  SELECT poll, stop_code,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
      AS change_type,
    concat_ws(',',
      if(a.is_flexhop_stop IS DISTINCT FROM b.is_flexhop_stop, 'is_flexhop_stop', NULL),
      if(a.latitude IS DISTINCT FROM b.latitude, 'latitude', NULL),
      if(a.logical_stop_code IS DISTINCT FROM b.logical_stop_code, 'logical_stop_code', NULL),
      if(a.longitude IS DISTINCT FROM b.longitude, 'longitude', NULL),
      if(a.stop_name IS DISTINCT FROM b.stop_name, 'stop_name', NULL),
      if(a.stop_point_ref IS DISTINCT FROM b.stop_point_ref, 'stop_point_ref', NULL)) AS differences
  FROM (FROM polls JOIN listed ON response_timestamp = previous_poll) a
    FULL JOIN (FROM polls JOIN listed ON response_timestamp = poll) b USING (poll, stop_code)
)
SELECT poll AS response_timestamp, stop_code, change_type,
  if(change_type = 'changed', differences, NULL) AS changed_columns
FROM compared WHERE change_type <> 'changed' OR differences <> ''
