SELECT format('ONLINE:checkout attempt {} item {}', attempt_no, item_no) AS source_ref, 'ONLINE' AS source_system,
       if(item_result = 'unavailable', 'checkout_blocked', NULL) AS event_type, attempt_no, basket_id,
       format('basket {}', basket_id) AS order_ref, pickup_cp_code AS source_code,
       pickup_cp_code AS pickup_source_code, item_no, quantity::BIGINT AS units, item_result, outcome,
       website_qty_shown, attempted_at AS event_ts, captured_at
FROM checkout_items
QUALIFY row_number() OVER (PARTITION BY attempt_no, item_no ORDER BY captured_at) = 1
