WITH sold AS (
    SELECT business_date AS full_date, product_code,
           if(event_type = 'store_sale', e.store_code, pickup_store_code) AS store_code,
           if(event_type = 'store_sale', 'in-store', 'online') AS sold_through,
           if(event_type = 'cancellation', -units, units) AS signed_units
    FROM load_stock_events e
    WHERE event_type IN ('store_sale', 'reservation', 'cancellation')
)
SELECT full_date, store_code, store_name, product_code, product_name, category, sold_through AS channel,
       sum(signed_units)::BIGINT AS units_sold, sum(signed_units * unit_price)::DECIMAL(38, 2) AS sales_value
FROM sold
JOIN listed_products USING (product_code)
JOIN physical_stores USING (store_code)
GROUP BY ALL
