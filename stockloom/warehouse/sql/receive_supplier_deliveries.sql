WITH dockets AS (
    SELECT d.*, store_no, delivered_at_utc AT TIME ZONE 'UTC' AS received_at
    FROM delivery_dockets d
    LEFT JOIN store_codes ON source_system = 'SUPPLY' AND source_code = location_code
    QUALIFY row_number() OVER (PARTITION BY supplier_id, supplier_order_no, delivery_no ORDER BY captured_at) = 1
), sums AS (
    SELECT l.supplier_id, supplier_order_no, delivery_no, sum(carton_count::BIGINT * units_per_carton)::BIGINT AS units,
           bool_and(coalesce(units_per_carton, 0) > 0) AS items_known, bool_and(coalesce(carton_count, 0) > 0) AS counted
    FROM (SELECT *, unnest(item_nos) AS item_no, unnest(cartons) AS carton_count FROM dockets) l
    LEFT JOIN current_catalogue USING (item_no)
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN coalesce(len(item_nos), 0) = 0 OR len(item_nos) IS DISTINCT FROM len(cartons) THEN 'bad_lists'
                WHEN received_at IS NULL THEN 'missing_time'
                WHEN store_no IS NULL THEN 'unknown_location'
                WHEN NOT items_known THEN 'unknown_item'
                WHEN NOT counted THEN 'bad_cartons' END AS fault
    FROM dockets
    LEFT JOIN sums USING (supplier_id, supplier_order_no, delivery_no)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_id, supplier_order_no, fault ORDER BY captured_at) AS place
    FROM judged
)
SELECT supplier_id, supplier_order_no, delivery_no, store_no, received_at,
       coalesce(fault, if(place = 1, 'booked', 'duplicate_order')) AS result,
       if(fault IS NULL AND place = 1, units, NULL) AS units
FROM placed
