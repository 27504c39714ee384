SELECT store_code, store_name, count(*) FILTER (low_stock) AS low_stock_products,
       string_agg(if(low_stock, product_code, NULL), ', ' ORDER BY product_code) AS products,
       (row_number() OVER (ORDER BY low_stock_products DESC, store_code))::INTEGER AS need_rank
FROM stock_by_store
GROUP BY store_code, store_name
