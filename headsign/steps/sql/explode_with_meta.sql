SELECT response_id, polled AS "ResponseTimestamp", line_ref AS "LineRef",
  direction_ref AS "DirectionRef", record ->> 'StopPointRef' AS "StopPointRef"
FROM records WHERE feed = 'timetable'
