WITH counted AS (
    SELECT store_code, store_name,
           (SELECT count(*) FROM load_stock_events
            WHERE event_type = 'checkout_blocked' AND pickup_store_code = s.store_code
              AND business_date > DATE '2026-04-23') AS blocked,
           (SELECT count(*) FROM stock_by_store b WHERE b.store_code = s.store_code AND in_store_quantity = 0)
               AS out_of_stock,
           (SELECT count(DISTINCT order_ref) FROM open_order_lines WHERE overdue AND pickup_store_code = s.store_code)
               AS overdue_orders
    FROM physical_stores s
)
SELECT * FROM counted WHERE blocked + out_of_stock + overdue_orders > 0
