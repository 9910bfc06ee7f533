WITH declared(feed, outer_list, own, in_extension, in_location) AS (VALUES
  ('timetable', '$.ServiceDelivery.EstimatedTimetableDelivery',
    ['StopPointRef', 'StopPointName', 'DestinationName', 'DestinationShortName', 'Via',
      'ExpectedDepartureTime', 'ExpectedArrivalTime', 'Extension'],
    ['IsRealTime', 'IsCheckOut'], []),
  ('lines', '$.LinesDelivery.AnnotatedLineRef', ['LineRef', 'LineName', 'Extension'],
    ['RouteType', 'RouteColor', 'RouteTextColor', 'LineHidden'], []),
  ('stops', '$.StopPointsDelivery.AnnotatedStopPointRef',
    ['StopPointRef', 'StopName', 'Location', 'Extension'],
    ['StopCode', 'LogicalStopCode', 'IsFlexhopStop'], ['Longitude', 'Latitude'])
),
drifted AS (
  SELECT DISTINCT feed, response_id, true AS has_undeclared FROM records JOIN declared USING (feed)
  WHERE NOT list_has_all(own, json_keys(record))
    OR NOT list_has_all(in_extension, json_keys(record, 'Extension'))
    OR NOT list_has_all(in_location, json_keys(record, 'Location'))
)
SELECT feed, response_id, received_at,
  CASE WHEN document IS NULL THEN 'malformed'
    WHEN json_type(document, outer_list) IS DISTINCT FROM 'ARRAY' THEN 'missing_path'
    WHEN has_undeclared THEN 'undeclared_field' END AS problem
FROM documents JOIN declared USING (feed) LEFT JOIN drifted USING (feed, response_id)
WHERE problem IS NOT NULL
