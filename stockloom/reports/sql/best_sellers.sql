WITH sold AS (
    SELECT product_code, product_name, sum(units_sold)::BIGINT AS units,
           sum(if(channel = 'in-store', units_sold, 0))::BIGINT AS in_store_units,
           sum(if(channel = 'online', units_sold, 0))::BIGINT AS online_units, sum(sales_value) AS sales_value
    FROM product_sales
    WHERE full_date > DATE '2026-04-23'
    GROUP BY product_code, product_name
)
SELECT product_code, product_name,
       (row_number() OVER (ORDER BY units DESC, sales_value DESC, product_code))::INTEGER AS seller_rank,
       units, in_store_units, online_units, sales_value,
       (SELECT count(*) FROM stock_by_store s WHERE s.product_code = sold.product_code AND in_store_quantity = 0)
           AS out_of_stock_stores
FROM sold
WHERE units > 0
QUALIFY seller_rank <= 8
