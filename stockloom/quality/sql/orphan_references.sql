WITH used(link_name, target, missing_value) AS (
    SELECT 'till_item', 'item', item_no FROM till_lines
    UNION ALL SELECT 'docket_item', 'item', unnest(item_nos) FROM delivery_dockets
    UNION ALL SELECT 'reservation_item', 'item', item_no FROM reservation_changes
    UNION ALL SELECT 'listed_item', 'item', item_no FROM item_list
    UNION ALL SELECT 'till_store', 'STORE code', store_no FROM till_lines
    UNION ALL SELECT 'docket_location', 'SUPPLY code', location_code FROM delivery_dockets
    UNION ALL SELECT 'checkout_point', 'ONLINE code', pickup_cp_code FROM checkout_items
    UNION ALL SELECT 'checkout_basket', 'basket', basket_id::VARCHAR FROM checkout_items
    UNION ALL SELECT 'checkout_item', 'web item', item_no FROM checkout_items
    UNION ALL SELECT 'order_hold', 'order', order_no::VARCHAR FROM checkout_items
    UNION ALL SELECT 'sync_run', 'refresh', sync_no::VARCHAR FROM sync_lines
), present(target, missing_value) AS (
    SELECT 'item', item_no FROM product_changes
    UNION ALL SELECT source_system || ' code', source_code FROM store_codes
    UNION ALL SELECT 'basket', basket_id::VARCHAR FROM baskets
    UNION ALL SELECT 'web item', item_no FROM web_products
    UNION ALL SELECT 'order', web_order_ref FROM reservation_changes
    UNION ALL SELECT 'refresh', sync_no::VARCHAR FROM sync_runs
)
SELECT link_name, missing_value, count(*) AS occurrences
FROM used
ANTI JOIN present USING (target, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
