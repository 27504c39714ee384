SELECT store_code, store_name,
       count(*) FILTER (source_store_code = store_code AND line_status = 'waiting to be sent') AS lines_to_send,
       count(*) FILTER (pickup_store_code = store_code AND line_status = 'in transit') AS lines_in_transit,
       count(DISTINCT order_ref) FILTER (pickup_store_code = store_code AND order_ready) AS orders_ready,
       count(DISTINCT order_ref) FILTER (pickup_store_code = store_code AND overdue) AS orders_overdue
FROM physical_stores
LEFT JOIN open_order_lines ON store_code IN (source_store_code, pickup_store_code)
GROUP BY store_code, store_name
