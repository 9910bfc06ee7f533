SELECT *, if(stop_code IN (SELECT stop_code FROM current_stops), 'updated', 'inserted') AS action
FROM landed_current_stops
UNION ALL
SELECT *, 'kept' FROM current_stops ANTI JOIN landed_current_stops USING (stop_code)
