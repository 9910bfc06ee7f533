WITH flags AS (
  SELECT 'raw_calls' AS table_name, * FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (id, via))) AS "\0"
      FROM raw_calls)
    ON COLUMNS(* EXCLUDE row_count))
  UNION ALL
  SELECT 'raw_lines', * FROM (
    UNPIVOT (
      SELECT count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (id, route_color, route_text_color))) AS "\0"
      FROM raw_lines)
    ON COLUMNS(* EXCLUDE row_count))
  UNION ALL
  SELECT 'raw_stops', * FROM (
    UNPIVOT (
      SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE id)) AS "\0"
      FROM (
        SELECT * REPLACE (
          if(isnan(longitude), NULL, longitude) AS longitude,
          if(isnan(latitude), NULL, latitude) AS latitude)
        FROM raw_stops))
    ON COLUMNS(* EXCLUDE row_count))
)
SELECT table_name, name AS column_name, row_count, row_count - value AS missing_count FROM flags
