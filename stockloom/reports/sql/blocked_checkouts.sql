WITH blocks AS (
    SELECT b.*, (SELECT arg_max({'covered': to_event_id, 'shown': after_qty}, sync_id)
                 FROM load_refresh_lines JOIN refresh_ranges USING (sync_no)
                 WHERE item_no = b.product_code AND to_event_id < b.event_id) AS refreshed
    FROM load_stock_events b
    WHERE event_type = 'checkout_blocked'
), earlier AS (
    SELECT b.event_id, sum(e.quantity_change)::BIGINT AS actual_combined,
           sum(if(e.event_type = 'reservation' AND e.event_id > refreshed.covered, e.units, 0))::BIGINT AS held_since
    FROM blocks b
    JOIN load_stock_events e ON e.product_code = b.product_code AND e.event_id <= b.event_id
    GROUP BY b.event_id
)
SELECT event_id, source_ref, order_ref, event_ts, product_code, pickup_store_code, units,
       (units * unit_price)::DECIMAL(38, 2) AS blocked_value, refreshed.shown - held_since AS website_showed,
       actual_combined,
       if(actual_combined < units, 'stock sold since the last refresh - website number was out of date',
          'enough stock in total but no single store had enough') AS reason,
       if(actual_combined < units, 'stale', 'split') AS reason_code
FROM blocks
JOIN earlier USING (event_id)
JOIN listed_products USING (product_code)
