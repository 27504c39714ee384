SELECT 'stores' AS measure, count(*) AS total FROM store_codes WHERE source_system = 'STORE'
UNION ALL SELECT 'items in store catalogue', count(*) FROM current_catalogue
UNION ALL SELECT 'items on warehouse product list', count(*) FROM item_list
UNION ALL SELECT 'source records extracted to staging', count(*) FROM validate_staged_records
UNION ALL SELECT 'stock events loaded into warehouse', count(*) FROM load_stock_events
UNION ALL SELECT 'source records rejected by ETL', count(*) FROM rejected_records
UNION ALL SELECT 'website refreshes', count(*) FROM refresh_ranges
UNION ALL SELECT 'events since the last refresh', count(*) FROM pending_events
UNION ALL SELECT 'store/product pairs not reconciled', mismatched_pairs FROM data_completeness
