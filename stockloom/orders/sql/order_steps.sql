SELECT *, list_position(['held', 'in_transit', 'arrived', 'collected', 'cancelled'], status) AS progress
FROM reservation_changes
WHERE progress > 0
QUALIFY row_number() OVER (PARTITION BY web_order_ref, web_line_no, status ORDER BY captured_at) = 1
