SELECT * FROM load_stock_events WHERE event_id > (SELECT coalesce(max(to_event_id), 0) FROM refresh_ranges)
