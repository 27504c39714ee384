SELECT * FROM till_lines
QUALIFY row_number() OVER (PARTITION BY sale_no, line_no ORDER BY captured_at) = 1
