WITH records AS (
    SELECT * FROM stage_till_lines
    UNION ALL BY NAME SELECT * FROM stage_delivery_lines
    UNION ALL BY NAME SELECT * FROM stage_reservation_steps
    UNION ALL BY NAME SELECT * FROM stage_checkout_items
), conformed AS (
    SELECT source_ref, source_system, event_type, item_no, source_code, pickup_source_code, order_ref, units,
           event_ts, captured_at,
           (SELECT c.store_code FROM store_codes c
            WHERE c.source_system = r.source_system AND c.source_code = r.source_code) AS store_code,
           (SELECT c.store_code FROM store_codes c
            WHERE c.source_system = r.source_system AND c.source_code = r.pickup_source_code) AS pickup_store_code,
           timezone('Australia/Sydney', event_ts)::DATE AS business_date
    FROM records r
), judged AS (
    SELECT *, CASE
        WHEN event_type IS NULL THEN NULL
        WHEN (item_no IN (SELECT item_no FROM item_list)) IS NOT TRUE THEN 'unknown_item'
        WHEN store_code IS NULL THEN 'unmapped_store'
        WHEN item_no NOT IN (SELECT product_code FROM listed_products) THEN 'item_not_in_dimension'
        WHEN store_code NOT IN (SELECT store_code FROM physical_stores) THEN 'store_not_in_dimension'
        WHEN order_ref IS NOT NULL AND (pickup_store_code IN (SELECT store_code FROM physical_stores)) IS NOT TRUE
            THEN 'unmapped_pickup'
        WHEN coalesce(units, 0) < 1 THEN 'bad_quantity'
        WHEN event_ts IS NULL THEN 'missing_time'
        WHEN year(business_date) NOT BETWEEN 2020 AND 2035 THEN 'date_out_of_range'
    END AS reason
    FROM conformed
)
SELECT * EXCLUDE (reason),
       CASE WHEN event_type IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS load_status,
       reason,
       CASE if(event_type IS NULL, 'skipped', reason)
           WHEN 'skipped' THEN 'The record moves no stock and is no blocked checkout'
           WHEN 'unknown_item'
               THEN format('Unknown item {}: not on the warehouse product list', coalesce(item_no, 'null'))
           WHEN 'unmapped_store'
               THEN format('{} code {} has no approved warehouse store', source_system, coalesce(source_code, 'null'))
           WHEN 'item_not_in_dimension' THEN format('Item {} is listed but missing from the store catalogue', item_no)
           WHEN 'store_not_in_dimension' THEN format('Store {} is not known to the store system', store_code)
           WHEN 'unmapped_pickup' THEN format('{} pickup code {} leads to no physical store',
                                              source_system, coalesce(pickup_source_code, 'null'))
           WHEN 'bad_quantity' THEN format('Quantity {} is not a positive number', coalesce(units::VARCHAR, 'null'))
           WHEN 'missing_time' THEN 'The record does not say when it happened'
           WHEN 'date_out_of_range' THEN format('Business date {} is outside the calendar', business_date)
       END AS note
FROM judged
