SELECT store_code, product_code, product_name, in_store_quantity,
       row_number() OVER (PARTITION BY store_code ORDER BY product_code) AS line_no,
       count(*) OVER (PARTITION BY store_code) AS low_stock_products
FROM stock_by_store
WHERE low_stock
