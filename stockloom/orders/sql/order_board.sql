SELECT l.*, product_name, pickup.store_name AS pickup_store, origin.store_name AS source_store,
       (epoch_us(TIMESTAMPTZ '2026-04-30 08:00:00+00') - epoch_us(reserved_at)) // 60000000 AS waiting_minutes
FROM open_order_lines l
JOIN listed_products USING (product_code)
JOIN physical_stores pickup ON pickup.store_code = pickup_store_code
JOIN physical_stores origin ON origin.store_code = source_store_code
