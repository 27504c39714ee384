WITH requests AS (SELECT DISTINCT * FROM cancellation_requests),
judged AS (
    SELECT r.*,
           CASE WHEN EXISTS (SELECT 1 FROM merge_reservations l
                             WHERE l.web_order_ref = r.web_order_ref AND status = 'in_transit') THEN 'in_transit'
                WHEN NOT EXISTS (SELECT 1 FROM merge_reservations l
                                 WHERE l.web_order_ref = r.web_order_ref AND status IN ('held', 'arrived'))
                  OR EXISTS (SELECT 1 FROM requests e
                             WHERE e.web_order_ref = r.web_order_ref AND e.reason IS NOT NULL
                               AND (e.requested_at, e.request_no) < (r.requested_at, r.request_no))
                     THEN 'nothing_to_cancel'
                WHEN reason IS NULL THEN 'no_reason'
                ELSE 'cancelled' END AS result
    FROM requests r
), cancelled AS (
    SELECT j.*, web_line_no, item_no, quantity, if(status = 'arrived', pickup_store_no, store_no) AS restock_store_no
    FROM judged j
    JOIN merge_reservations USING (web_order_ref)
    WHERE result = 'cancelled' AND status IN ('held', 'arrived')
)
SELECT request_no, web_order_ref, result, web_line_no, c.item_no, quantity, restock_store_no,
       CASE WHEN restock_store_no IS NOT NULL AND c.item_no IS NOT NULL AND quantity > 0
            THEN coalesce(in_store_quantity, 0)
                 + sum(greatest(quantity, 0)) OVER (PARTITION BY restock_store_no, c.item_no) END::BIGINT AS shelf_after,
       requested_at AS closed_at, reason AS cancel_reason
FROM cancelled c
LEFT JOIN store_stock s ON s.store_no = restock_store_no AND s.item_no = c.item_no
UNION ALL BY NAME
SELECT request_no, web_order_ref, result FROM judged WHERE result <> 'cancelled'
