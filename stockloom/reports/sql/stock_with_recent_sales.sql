SELECT store_code, product_code, product_name, category, in_store_quantity, reserved_quantity, total_on_hand,
       (SELECT coalesce(sum(units_sold), 0)::BIGINT FROM product_sales p
        WHERE p.store_code = s.store_code AND p.product_code = s.product_code AND full_date > DATE '2026-04-23')
           AS sold_7_days,
       if(in_store_quantity = 0, 'Out of stock', if(low_stock, 'Low stock', 'Available')) AS stock_status
FROM stock_by_store s
