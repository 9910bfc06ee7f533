SELECT response_id, record_no - 1 AS record_index, line_ref AS "LineRef", line_name AS "LineName"
FROM landed_lines
