WITH RECURSIVE served AS (SELECT DISTINCT stop_code, line_ref FROM clean_calls),
ties AS (
  SELECT DISTINCT a.line_ref AS line_a, b.line_ref AS line_b
  FROM served a JOIN served b USING (stop_code)
),
reach AS (
  SELECT line_ref, min(stop_code) AS reached FROM served GROUP BY line_ref
  UNION
  SELECT line_b, reached FROM reach JOIN ties ON line_a = line_ref
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (
  SELECT stop_code, min(reached) AS component FROM served JOIN reach USING (line_ref) GROUP BY ALL)
