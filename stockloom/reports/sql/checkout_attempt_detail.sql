SELECT c.attempt_no, c.item_no, c.basket_id, b.status AS basket_status, attempted_at, outcome, order_no,
       max(order_no) OVER (PARTITION BY c.basket_id) AS bag_order_no,
       pickup_cp_code, p.site_name AS pickup_cp_name, v.pickup_store_code, title, quantity, website_qty_shown,
       item_result, source_cp_code, s.site_name AS source_cp_name, load_status, reason, note, event_id
FROM first_checkout_copies c
JOIN validate_staged_records v ON v.source_ref = 'ONLINE:checkout attempt ' || c.attempt_no || ' item ' || c.item_no
LEFT JOIN load_stock_events e ON e.source_ref = v.source_ref
LEFT JOIN baskets b ON b.basket_id = c.basket_id
LEFT JOIN web_products w ON w.item_no = c.item_no
LEFT JOIN store_codes p ON p.source_system = 'ONLINE' AND p.source_code = pickup_cp_code
LEFT JOIN store_codes s ON s.source_system = 'ONLINE' AND s.source_code = source_cp_code
