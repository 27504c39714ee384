WITH counts(key_name, parts, occurrences) AS (
    SELECT 'barcode', [barcode], count(*) FROM current_catalogue GROUP BY ALL
    UNION ALL SELECT 'receipt_line', [sale_no::VARCHAR, line_no::VARCHAR], count(*) FROM till_lines GROUP BY ALL
    UNION ALL SELECT 'supplier_order', [supplier_id, supplier_order_no], count(DISTINCT delivery_no)
              FROM delivery_dockets GROUP BY ALL
    UNION ALL SELECT 'order_line', [web_order_ref, web_line_no::VARCHAR], count(DISTINCT reservation_no)
              FROM reservation_changes GROUP BY ALL
    UNION ALL SELECT 'order_item', [web_order_ref, item_no], count(DISTINCT web_line_no)
              FROM reservation_changes GROUP BY ALL
    UNION ALL SELECT 'basket_order', [basket_id::VARCHAR], count(DISTINCT order_no) FROM checkout_items GROUP BY ALL
)
SELECT key_name, parts[1] AS key_1, parts[2] AS key_2, occurrences
FROM counts
WHERE occurrences > 1 AND list_count(parts) = len(parts)
