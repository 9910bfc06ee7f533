WITH stamps AS (
  SELECT response_id, received_at, delivery ->> 'ResponseTimestamp' AS stamp,
    try_cast(regexp_extract(stamp, '^[-\d]{10}T[:\d]{8}(\.\d{1,6})?') AS TIMESTAMP) AS wall_time,
    wall_time - coalesce(try_cast(ltrim(regexp_extract(stamp, '[+-]\d\d:\d\d$'), '+') || ':00'
      AS INTERVAL), INTERVAL 0 HOUR) AS utc_time
  FROM deliveries
),
polls AS (
  SELECT utc_time, wall_time, count(DISTINCT response_id) AS responses, max(received_at) AS landed
  FROM stamps WHERE wall_time IS NOT NULL GROUP BY ALL
)
SELECT utc_time, wall_time, responses,
  epoch(utc_time - lag(utc_time) OVER (ORDER BY utc_time, wall_time)) AS gap_seconds,
  epoch(landed - utc_time) AS landing_seconds,
  EXISTS (FROM polls e WHERE e.utc_time < p.utc_time AND e.wall_time >= p.wall_time) AS misordered
FROM polls p
