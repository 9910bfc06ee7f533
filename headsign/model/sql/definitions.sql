-- The terms that the statements of all queries share.
WITH
clean_calls AS (
  SELECT * FROM raw_calls WHERE is_check_out AND COLUMNS(* EXCLUDE via) IS NOT NULL
),
silver_calls AS (
  SELECT *, md5(line_ref || '-' || direction_ref || '-' || destination_name) AS direction_id
  FROM clean_calls
  QUALIFY row_number() OVER (
    PARTITION BY stop_code, stop_point_name, destination_name, destination_short_name,
      expected_departure_time, expected_arrival_time, is_real_time, line_ref, direction_ref
    ORDER BY response_timestamp, id) = 1
),
numbered_calls AS (
  SELECT * REPLACE (row_number() OVER (ORDER BY response_timestamp, id) AS id) FROM silver_calls
),
complete_lines AS (
  SELECT * FROM raw_lines WHERE COLUMNS(* EXCLUDE (route_color, route_text_color)) IS NOT NULL
),
colored_lines AS (
  SELECT * REPLACE (
    '#' || coalesce(route_color, 'None') AS route_color,
    '#' || coalesce(route_text_color, 'None') AS route_text_color)
  FROM complete_lines
),
current_lines AS (
  SELECT * EXCLUDE id FROM colored_lines
  QUALIFY row_number() OVER (PARTITION BY line_ref ORDER BY response_timestamp DESC, id DESC) = 1
),
last_stop_rows AS (
  SELECT * FROM raw_stops
  QUALIFY row_number() OVER (PARTITION BY response_timestamp, stop_code ORDER BY id DESC) = 1
),
stop_descriptions AS (
  SELECT stop_code, logical_stop_code, stop_name, stop_point_ref, longitude, latitude,
    is_flexhop_stop, response_timestamp
  FROM last_stop_rows
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
),
current_stops AS (
  SELECT * FROM stop_descriptions
  QUALIFY row_number() OVER (PARTITION BY stop_code ORDER BY response_timestamp DESC) = 1
),
located_stops AS (
  SELECT * FROM current_stops WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
stop_distances AS NOT MATERIALIZED (
  SELECT a.stop_code AS stop_a, b.stop_code AS stop_b,
    2 * 6371000 * asin(sqrt(greatest(0, least(1,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS metres
  FROM current_stops a, current_stops b
),
fact_calls AS (
  SELECT * FROM silver_calls SEMI JOIN current_stops USING (stop_code)
    SEMI JOIN current_lines USING (line_ref)
),
documents AS (
  SELECT feed, response_id, received_at,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
  FROM (
    SELECT 'timetable' AS feed, * FROM timetable_responses
    UNION SELECT 'lines', * FROM line_responses
    UNION SELECT 'stops', * FROM stop_responses)
),
deliveries AS (
  SELECT response_id, received_at, unnest(items) AS delivery,
    generate_subscripts(items, 1) AS delivery_no
  FROM (
    SELECT *, document -> '$.ServiceDelivery.EstimatedTimetableDelivery[*]' AS items
    FROM documents WHERE feed = 'timetable')
),
journeys AS (
  SELECT response_id, received_at, polled, journey,
    (row_number() OVER (PARTITION BY response_id ORDER BY delivery_no, item_no))::INT AS journey_no
  FROM (
    SELECT response_id, received_at, delivery_no, polled, unnest(items) AS journey,
      generate_subscripts(items, 1) AS item_no
    FROM (
      SELECT *, delivery ->> 'ResponseTimestamp' AS polled,
        delivery -> '$.EstimatedJourneyVersionFrame[*].EstimatedVehicleJourney[*]' AS items
      FROM deliveries))
),
records AS (
  SELECT * EXCLUDE items, unnest(items) AS record, generate_subscripts(items, 1)::INT AS record_no,
    try_cast(regexp_extract(polled, '^[-\d]{10}T[:\d]{8}(\.\d{1,6})?') AS TIMESTAMP)
      AS response_timestamp
  FROM (
    SELECT 'timetable' AS feed, response_id, received_at, polled,
      journey -> '$.EstimatedCalls[*]' AS items, journey_no,
      journey ->> 'LineRef' AS line_ref, journey ->> 'DirectionRef' AS direction_ref
    FROM journeys
    UNION ALL
    SELECT feed, response_id, received_at, document ->> '$.LinesDelivery.ResponseTimestamp',
      document -> '$.LinesDelivery.AnnotatedLineRef[*]', NULL, NULL, NULL
    FROM documents WHERE feed = 'lines'
    UNION ALL
    SELECT feed, response_id, received_at, document ->> '$.StopPointsDelivery.ResponseTimestamp',
      document -> '$.StopPointsDelivery.AnnotatedStopPointRef[*]', NULL, NULL, NULL
    FROM documents WHERE feed = 'stops')
),
landed_calls AS (
  SELECT response_id, journey_no, record_no AS call_no,
    record ->> 'StopPointRef' AS stop_code,
    record ->> 'StopPointName' AS stop_point_name,
    record ->> 'DestinationName' AS destination_name,
    record ->> 'DestinationShortName' AS destination_short_name,
    record ->> 'Via' AS via,
    try_cast(regexp_extract(record ->> 'ExpectedDepartureTime', '^[-\d]{10}T[:\d]{8}(\.\d{1,6})?')
      AS TIMESTAMP) AS expected_departure_time,
    try_cast(regexp_extract(record ->> 'ExpectedArrivalTime', '^[-\d]{10}T[:\d]{8}(\.\d{1,6})?')
      AS TIMESTAMP) AS expected_arrival_time,
    (record ->> '$.Extension.IsRealTime')::BOOLEAN AS is_real_time,
    (record ->> '$.Extension.IsCheckOut')::BOOLEAN AS is_check_out,
    line_ref, direction_ref, response_timestamp
  FROM records WHERE feed = 'timetable'
),
landed_lines AS (
  SELECT response_id, record_no,
    record ->> 'LineRef' AS line_ref,
    record ->> 'LineName' AS line_name,
    record ->> '$.Extension.RouteType' AS route_type,
    record ->> '$.Extension.RouteColor' AS route_color,
    record ->> '$.Extension.RouteTextColor' AS route_text_color,
    (record ->> '$.Extension.LineHidden')::BOOLEAN AS line_hidden,
    response_timestamp
  FROM records WHERE feed = 'lines'
),
landed_stops AS (
  SELECT response_id, record_no,
    record ->> 'StopPointRef' AS stop_point_ref,
    record ->> 'StopName' AS stop_name,
    (record ->> '$.Location.Longitude')::DOUBLE AS longitude,
    (record ->> '$.Location.Latitude')::DOUBLE AS latitude,
    record ->> '$.Extension.StopCode' AS stop_code,
    record ->> '$.Extension.LogicalStopCode' AS logical_stop_code,
    (record ->> '$.Extension.IsFlexhopStop')::BOOLEAN AS is_flexhop_stop,
    response_timestamp
  FROM records WHERE feed = 'stops'
),
landed_clean_calls AS (
  SELECT * FROM landed_calls WHERE is_check_out AND COLUMNS(* EXCLUDE via) IS NOT NULL
),
landed_current_lines AS (
  SELECT * EXCLUDE (response_id, record_no) REPLACE (
    '#' || coalesce(route_color, 'None') AS route_color,
    '#' || coalesce(route_text_color, 'None') AS route_text_color)
  FROM landed_lines
  WHERE COLUMNS(* EXCLUDE (route_color, route_text_color)) IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY line_ref ORDER BY response_timestamp DESC, response_id DESC, record_no DESC) = 1
),
landed_current_stops AS (
  SELECT stop_code, logical_stop_code, stop_name, stop_point_ref, longitude, latitude,
    is_flexhop_stop, response_timestamp
  FROM (
    SELECT * FROM landed_stops
    QUALIFY row_number() OVER (
      PARTITION BY response_timestamp, stop_code ORDER BY response_id DESC, record_no DESC) = 1)
  WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stop_code ORDER BY response_timestamp DESC) = 1
),
hops AS (
  SELECT a.line_ref, a.response_timestamp, a.stop_code AS from_stop, b.stop_code AS to_stop,
    a.expected_departure_time AS departure_time, b.expected_arrival_time AS arrival_time,
    epoch(b.expected_arrival_time - a.expected_departure_time) AS run_seconds
  FROM landed_calls a JOIN landed_calls b
    ON a.response_id = b.response_id AND a.journey_no = b.journey_no AND b.call_no = a.call_no + 1
  WHERE a.stop_code <> b.stop_code
),
predictions AS (
  SELECT DISTINCT stop_code, line_ref, direction_ref, destination_name,
    response_timestamp AS poll, expected_departure_time AS departure
  FROM clean_calls
),
close_polls AS (
  SELECT poll, lead(poll) OVER (ORDER BY poll) AS next_poll
  FROM (SELECT DISTINCT poll FROM predictions)
  QUALIFY next_poll <= poll + INTERVAL 15 MINUTE
)
