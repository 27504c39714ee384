SELECT * FROM checkout_items QUALIFY row_number() OVER (PARTITION BY attempt_no, item_no ORDER BY captured_at) = 1
