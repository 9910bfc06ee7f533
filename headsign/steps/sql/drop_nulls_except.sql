SELECT * FROM raw_calls WHERE COLUMNS(* EXCLUDE via) IS NOT NULL
