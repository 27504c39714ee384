SELECT row_number() OVER (ORDER BY captured_at, event_ts, source_ref) AS event_id, source_ref, source_system,
       event_type, item_no AS product_code, store_code, pickup_store_code, order_ref, units,
       units * on_shelf AS quantity_change, units * on_reserve AS reserved_change, event_ts, captured_at,
       business_date, strftime(business_date, '%Y%m%d')::INTEGER AS date_key
FROM validate_staged_records
JOIN (VALUES ('store_sale', -1, 0), ('supplier_delivery', 1, 0), ('reservation', -1, 1), ('transfer_out', 0, -1),
             ('transfer_in', 0, 1), ('collection', 0, -1), ('cancellation', 1, -1), ('checkout_blocked', 0, 0)
     ) effects(event_type, on_shelf, on_reserve) USING (event_type)
WHERE load_status = 'loaded'
