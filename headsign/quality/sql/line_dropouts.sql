WITH polls AS (
  SELECT poll, lag(poll) OVER (ORDER BY poll) AS previous_poll,
    lead(poll) OVER (ORDER BY poll) AS next_poll
  FROM (SELECT DISTINCT response_timestamp AS poll FROM raw_calls WHERE poll IS NOT NULL)
),
counts AS (
  SELECT line_ref, response_timestamp AS poll, count(*) AS calls FROM raw_calls GROUP BY ALL
)
SELECT b.line_ref, p.poll AS response_timestamp, coalesce(c.calls, 0) AS row_count,
  b.calls AS rows_before, a.calls AS rows_after
FROM polls p
  JOIN counts b ON b.poll = p.previous_poll
  JOIN counts a ON a.poll = p.next_poll AND a.line_ref = b.line_ref
  LEFT JOIN counts c ON c.poll = p.poll AND c.line_ref = b.line_ref
WHERE epoch(p.poll - p.previous_poll) <= 900 AND epoch(p.next_poll - p.poll) <= 900
  AND 2 * row_count < least(rows_before, rows_after)
