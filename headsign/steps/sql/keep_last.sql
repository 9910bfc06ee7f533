SELECT * FROM last_stop_rows
