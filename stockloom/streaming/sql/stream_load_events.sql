SELECT source_ref, * EXCLUDE (source_ref, date_key) FROM load_stock_events
