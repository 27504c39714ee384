SELECT product_code, product_name, sum(in_store_quantity)::BIGINT AS available,
       sum(reserved_quantity)::BIGINT AS reserved, sum(sold_7_days)::BIGINT AS sold,
       row_number() OVER (ORDER BY available, sold DESC, product_code) AS list_position
FROM stock_with_recent_sales
GROUP BY product_code, product_name
