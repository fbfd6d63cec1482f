SELECT file_id, line, reason FROM {{delivered_lines}} WHERE line_number > 0 AND reason IS NOT NULL
