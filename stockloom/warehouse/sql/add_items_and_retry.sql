WITH retried AS (
    SELECT source_ref, item_no, event_ts, reason AS previous_reason, CASE
        WHEN reason <> 'unknown_item' OR (item_no IN (SELECT item_no FROM product_changes)) IS NOT TRUE THEN reason
        WHEN store_code IS NULL THEN 'unmapped_store'
        WHEN store_code NOT IN (SELECT store_code FROM physical_stores) THEN 'store_not_in_dimension'
        WHEN order_ref IS NOT NULL AND (pickup_store_code IN (SELECT store_code FROM physical_stores)) IS NOT TRUE
            THEN 'unmapped_pickup'
        WHEN coalesce(units, 0) < 1 THEN 'bad_quantity'
        WHEN event_ts IS NULL THEN 'missing_time'
        WHEN year(business_date) NOT BETWEEN 2020 AND 2035 THEN 'date_out_of_range'
    END AS new_reason
    FROM validate_staged_records
    WHERE load_status = 'rejected'
)
SELECT source_ref, item_no, previous_reason, if(new_reason IS NULL, 'loaded', 'rejected') AS load_status,
       new_reason AS reason,
       if(new_reason IS NULL,
          (SELECT count(*) FROM load_stock_events)
              + row_number() OVER (PARTITION BY new_reason ORDER BY event_ts, source_ref),
          NULL) AS event_id
FROM retried
