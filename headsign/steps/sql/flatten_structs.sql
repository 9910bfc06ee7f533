SELECT response_id, polled AS "ResponseTimestamp", stop_point_ref AS "StopPointRef",
  stop_name AS "StopName", longitude AS "Location_Longitude", latitude AS "Location_Latitude",
  stop_code AS "Extension_StopCode", logical_stop_code AS "Extension_LogicalStopCode",
  is_flexhop_stop AS "Extension_IsFlexhopStop"
FROM landed_stops JOIN records USING (response_id, record_no) WHERE feed = 'stops'
