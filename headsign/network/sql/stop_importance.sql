WITH RECURSIVE links AS (
  SELECT from_stop, to_stop, count(*) / sum(count(*)) OVER (PARTITION BY from_stop) AS share
  FROM hops GROUP BY from_stop, to_stop
),
nodes AS (
  SELECT stop_code, count(*) OVER () AS n,
    stop_code NOT IN (SELECT from_stop FROM links) AS is_dead_end
  FROM (SELECT from_stop AS stop_code FROM links UNION SELECT to_stop FROM links)
),
scores AS (
  SELECT 0 AS iteration, stop_code, 1 / n AS score FROM nodes
  UNION ALL
  SELECT iteration + 1, stop_code,
    0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
  FROM scores JOIN nodes USING (stop_code)
    LEFT JOIN (
      SELECT to_stop, sum(score * share) AS inflow
      FROM links JOIN scores ON stop_code = from_stop GROUP BY to_stop) ON to_stop = stop_code
  WHERE iteration < 20
)
SELECT stop_code, score FROM scores WHERE iteration = 20
