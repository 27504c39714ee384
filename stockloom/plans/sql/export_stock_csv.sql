SELECT store_code, store_name, product_code, product_name, category, in_store_quantity::VARCHAR AS in_store_quantity,
       reserved_quantity::VARCHAR AS reserved_quantity, total_on_hand::VARCHAR AS total_on_hand,
       if(low_stock, 't', 'f') AS low_stock,
       strftime(local_time, '%Y-%m-%d %H:%M:%S+') || date_diff('hour', timezone('UTC', last_event_at), local_time)
           AS last_event_at
FROM (SELECT *, timezone('Australia/Sydney', last_event_at) AS local_time FROM stock_by_store)
