SELECT sent,
  try_cast(regexp_extract(sent, '^[-\d]{10}T[:\d]{8}(\.\d{1,6})?') AS TIMESTAMP) AS wall_time,
  wall_time - coalesce(try_cast(ltrim(regexp_extract(sent, '[+-]\d\d:\d\d$'), '+') || ':00'
    AS INTERVAL), INTERVAL 0 HOUR) AS utc_time
FROM (
  SELECT DISTINCT record ->> 'ExpectedDepartureTime' AS sent FROM records WHERE feed = 'timetable')
