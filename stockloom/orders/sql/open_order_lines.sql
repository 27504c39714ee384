WITH lines AS (
    SELECT order_ref, product_code, max(units) AS units, max(pickup_store_code) AS pickup_store_code,
           arg_min(store_code, event_id) FILTER (event_type = 'reservation') AS source_store_code,
           min(event_ts) FILTER (event_type = 'reservation') AS reserved_at,
           max(event_ts) FILTER (event_type = 'transfer_in') AS arrived_at,
           arg_max(event_type, event_id) AS last_step
    FROM load_stock_events
    WHERE order_ref IS NOT NULL AND event_type <> 'checkout_blocked'
    GROUP BY order_ref, product_code
), placed AS (
    SELECT *, source_store_code <> pickup_store_code AS is_transfer,
           last_step = 'transfer_in' OR (last_step = 'reservation' AND NOT is_transfer) AS ready
    FROM lines
    WHERE last_step NOT IN ('collection', 'cancellation')
), ready_orders AS (
    SELECT order_ref, true AS all_ready, max(if(NOT is_transfer, reserved_at, arrived_at)) AS order_ready_at
    FROM placed
    GROUP BY order_ref
    HAVING bool_and(ready)
)
SELECT order_ref, product_code, units, pickup_store_code, source_store_code, is_transfer, reserved_at,
       if(ready, 'ready for collection', if(last_step = 'transfer_out', 'in transit', 'waiting to be sent'))
           AS line_status,
       all_ready IS TRUE AS order_ready, order_ready_at,
       (order_ready_at < TIMESTAMPTZ '2026-04-27 08:00:00+00') IS TRUE AS overdue
FROM placed
LEFT JOIN ready_orders USING (order_ref)
WHERE source_store_code IS NOT NULL
