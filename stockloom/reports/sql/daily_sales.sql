SELECT full_date, dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend, store_code, store_name,
       channel, category, sum(units_sold)::BIGINT AS units_sold, sum(sales_value) AS sales_value
FROM product_sales
GROUP BY ALL
