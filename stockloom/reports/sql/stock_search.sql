SELECT store_code, product_code, store_name, product_name, category, in_store_quantity, reserved_quantity
FROM stock_by_store
WHERE low_stock AND (contains(lower(product_name), 'al') OR contains(lower(product_code), 'al'))
