SELECT web_order_ref, web_line_no, status,
       CASE WHEN ready THEN 'collected' WHEN status = 'held' THEN 'in_transit' ELSE 'arrived' END AS next_status,
       item_no, if(next_status = 'in_transit', store_no, pickup_store_no) AS stock_store_no,
       if(stock_store_no IS NULL OR item_no IS NULL OR coalesce(quantity, 0) < 1, 0,
          quantity::BIGINT * if(next_status = 'arrived', 1, -1)) AS reserved_change,
       TIMESTAMPTZ '2026-04-30 08:00:00+00' AS changed_at
FROM open_reservations
JOIN order_readiness USING (web_order_ref)
WHERE order_ready OR NOT ready
