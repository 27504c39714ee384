SELECT web_order_ref, web_line_no, * EXCLUDE (web_order_ref, web_line_no, progress)
FROM order_steps
QUALIFY row_number() OVER (PARTITION BY web_order_ref, web_line_no ORDER BY progress DESC) = 1
