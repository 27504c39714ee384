WITH moved AS (
    SELECT sum(quantity_change) AS on_shelf, sum(reserved_change) AS on_reserve
    FROM pending_events
    GROUP BY store_code, product_code
)
SELECT (count(*) + 1)::INTEGER AS sync_id, (SELECT coalesce(max(sync_no), 0) + 1 FROM sync_runs) AS sync_no,
       TIMESTAMPTZ '2026-04-30 08:00:00+00' AS run_at, 'manual' AS triggered_by,
       coalesce(max(r.to_event_id), 0) AS from_event_id, (SELECT count(*) FROM load_stock_events) AS to_event_id,
       (SELECT count(*) FROM pending_events) AS events_processed,
       (SELECT count(*) FROM refresh_website_stock WHERE changed) AS products_changed,
       (SELECT count(*) FROM refresh_website_stock JOIN listed_products ON product_code = item_no WHERE changed)
           + (SELECT count(nullif(on_shelf, 0)) + count(nullif(on_reserve, 0)) FROM moved) AS numbers_changed,
       (SELECT mismatched_pairs FROM data_completeness) AS store_mismatches
FROM refresh_ranges r
