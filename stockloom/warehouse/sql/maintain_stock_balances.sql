SELECT store_code, product_code,
       sum(if(earlier, quantity_change, 0))::BIGINT AS in_store_before,
       sum(if(earlier, reserved_change, 0))::BIGINT AS reserved_before,
       sum(quantity_change)::BIGINT AS in_store_quantity, sum(reserved_change)::BIGINT AS reserved_quantity,
       max(event_id) AS last_event_id,
       CASE WHEN bool_and(earlier) THEN 'kept' WHEN bool_or(earlier) THEN 'updated' ELSE 'inserted' END AS last_action
FROM (SELECT *, captured_at < TIMESTAMPTZ '2026-04-24 00:00:00+00' AS earlier FROM load_stock_events)
GROUP BY store_code, product_code
