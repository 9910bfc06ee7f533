WITH RECURSIVE links AS (
  SELECT from_stop, to_stop, min(epoch_us(arrival_time) - epoch_us(departure_time)) AS weight
  FROM hops WHERE run_seconds > 0 GROUP BY ALL
),
hub AS (SELECT from_stop FROM links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
best(stop_code, micros, link_count) USING KEY (stop_code) AS (
  SELECT from_stop, 0::BIGINT, 0 FROM hub
  UNION ALL
  SELECT to_stop, b.micros + weight, b.link_count + 1
  FROM best b JOIN links ON from_stop = b.stop_code
    LEFT JOIN recurring.best known ON known.stop_code = to_stop
  WHERE known.micros IS NULL
    OR (b.micros + weight, b.link_count + 1) < (known.micros, known.link_count)
  QUALIFY row_number() OVER (PARTITION BY to_stop ORDER BY b.micros + weight, b.link_count) = 1
)
SELECT stop_code, (FROM hub) AS origin, micros / 1e6 AS seconds, link_count FROM best
