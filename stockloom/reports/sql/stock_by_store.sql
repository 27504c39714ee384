WITH shelves AS (
    SELECT *, unnest((SELECT list(store_code) FROM physical_stores)) AS store_code FROM listed_products
)
SELECT store_code, store_name, product_code, product_name, category,
       coalesce(b.in_store_quantity, 0) AS in_store_quantity, coalesce(b.reserved_quantity, 0) AS reserved_quantity,
       coalesce(b.in_store_quantity + b.reserved_quantity, 0) AS total_on_hand,
       coalesce(b.in_store_quantity, 0) <= 2 AS low_stock, last_event_at
FROM shelves
JOIN physical_stores USING (store_code)
LEFT JOIN shelf_balances b USING (store_code, product_code)
