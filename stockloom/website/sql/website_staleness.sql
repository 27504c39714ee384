WITH latest AS (
    SELECT max(sync_id) AS last_sync_id, arg_max(run_at, sync_id) AS last_sync_at,
           arg_max(triggered_by, sync_id) AS last_sync_trigger,
           (epoch_us(TIMESTAMPTZ '2026-04-30 08:00:00+00') - epoch_us(last_sync_at)) // 1000000 AS seconds_since_sync
    FROM refresh_ranges
), since AS (
    SELECT count(*) AS pending_events, count(*) FILTER (event_type = 'store_sale') AS pending_sales,
           count(*) FILTER (source_system = 'SUPPLY') AS pending_supplier_deliveries,
           count(*) FILTER (source_system = 'STORE' AND order_ref IS NOT NULL) AS pending_order_events,
           count(*) FILTER (source_system = 'ONLINE') AS pending_checkout_blocks
    FROM pending_events
)
SELECT latest.*, since.*,
       (SELECT count(*) FROM website_vs_actual WHERE overstated_by <> 0) AS products_out_of_date,
       (SELECT count(*) FROM rejected_records) AS source_rows_not_loaded
FROM latest POSITIONAL JOIN since
