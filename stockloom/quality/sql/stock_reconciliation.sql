SELECT live.store_no, live.item_no, codes.store_code, listed.item_no AS product_code,
       live.in_store_quantity::BIGINT AS source_in_store, b.in_store_quantity AS warehouse_in_store,
       live.reserved_quantity::BIGINT AS source_reserved, b.reserved_quantity AS warehouse_reserved,
       CASE WHEN listed.item_no IS NULL THEN 'not in warehouse - unknown item'
            WHEN codes.store_code IS NULL THEN 'not in warehouse - unmapped store code'
            WHEN source_in_store = coalesce(warehouse_in_store, 0)
             AND source_reserved = coalesce(warehouse_reserved, 0) THEN 'match'
            ELSE 'quantity differs' END AS status
FROM store_stock live
LEFT JOIN store_codes codes ON codes.source_system = 'STORE' AND codes.source_code = live.store_no
LEFT JOIN item_list listed ON listed.item_no = live.item_no
LEFT JOIN shelf_balances b ON b.store_code = codes.store_code AND b.product_code = listed.item_no
