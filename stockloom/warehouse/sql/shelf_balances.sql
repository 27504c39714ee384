SELECT store_code, product_code, sum(quantity_change)::BIGINT AS in_store_quantity,
       sum(reserved_change)::BIGINT AS reserved_quantity, count(*) AS event_count, max(event_ts) AS last_event_at
FROM load_stock_events
GROUP BY ALL
