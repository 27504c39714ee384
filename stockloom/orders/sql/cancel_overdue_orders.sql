SELECT web_order_ref, web_line_no, item_no, quantity, pickup_store_no AS restock_store_no, ready_at,
       TIMESTAMPTZ '2026-04-30 08:00:00+00' AS closed_at, 'Not collected within 3 days' AS cancel_reason,
       format('STORE:order {} line {} cancelled', web_order_ref, web_line_no) AS source_ref
FROM open_reservations
JOIN order_readiness USING (web_order_ref)
WHERE overdue
