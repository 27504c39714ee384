SELECT source_ref, v.source_system, item_no, v.captured_at, load_status, reason, note, event_id, 1 AS etl_run_id
FROM validate_staged_records v
LEFT JOIN load_stock_events USING (source_ref)
