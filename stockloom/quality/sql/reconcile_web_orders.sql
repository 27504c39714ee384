WITH paid AS (
    SELECT order_no::VARCHAR AS web_order_ref,
           (row_number() OVER (PARTITION BY order_no ORDER BY item_no, attempt_no))::INTEGER AS web_line_no,
           basket_id, item_no AS paid_item_no, quantity AS paid_quantity,
           s.store_no AS paid_store_no, p.store_no AS paid_pickup_store_no
    FROM first_checkout_copies
    LEFT JOIN store_codes s ON s.source_system = 'ONLINE' AND s.source_code = source_cp_code
    LEFT JOIN store_codes p ON p.source_system = 'ONLINE' AND p.source_code = pickup_cp_code
    WHERE outcome = 'paid' AND order_no IS NOT NULL
), held AS (
    SELECT web_order_ref, web_line_no, status, item_no AS held_item_no, quantity AS held_quantity,
           store_no AS held_store_no, pickup_store_no AS held_pickup_store_no
    FROM merge_reservations
)
SELECT *,
       CASE WHEN status IS NULL THEN 'not_held'
            WHEN basket_id IS NULL THEN 'not_paid'
            WHEN (paid_item_no = held_item_no) IS NOT TRUE THEN 'item_differs'
            WHEN (paid_quantity = held_quantity) IS NOT TRUE THEN 'quantity_differs'
            WHEN (paid_store_no = held_store_no) IS NOT TRUE THEN 'source_differs'
            WHEN (paid_pickup_store_no = held_pickup_store_no) IS NOT TRUE THEN 'pickup_differs'
            ELSE 'match' END AS finding
FROM paid
FULL JOIN held USING (web_order_ref, web_line_no)
