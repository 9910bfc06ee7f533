WITH declared(feed, paths) AS (VALUES
  ('timetable', ['StopPointRef', 'StopPointName', 'DestinationName', 'DestinationShortName', 'Via',
    'ExpectedDepartureTime', 'ExpectedArrivalTime', 'Extension', 'Extension.IsRealTime',
    'Extension.IsCheckOut']),
  ('lines', ['LineRef', 'LineName', 'Extension', 'Extension.RouteType', 'Extension.RouteColor',
    'Extension.RouteTextColor', 'Extension.LineHidden']),
  ('stops', ['StopPointRef', 'StopName', 'Location', 'Location.Longitude', 'Location.Latitude',
    'Extension', 'Extension.StopCode', 'Extension.LogicalStopCode', 'Extension.IsFlexhopStop'])
),
objects AS (
  SELECT feed, received_at, '' AS prefix, record AS object FROM records
  UNION ALL SELECT feed, received_at, 'Extension.', record -> 'Extension' FROM records
  UNION ALL SELECT feed, received_at, 'Location.', record -> 'Location' FROM records
)
SELECT feed, prefix || name AS field_path, list_contains(paths, prefix || name) AS declared,
  count(*) AS record_count, count(*) FILTER (json_type(object, '/' || name) = 'NULL') AS null_count,
  min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(json_keys(object)) AS name FROM objects) JOIN declared USING (feed)
GROUP BY 1, 2, 3
