SELECT item_no, (SELECT coalesce(max(sync_no), 0) + 1 FROM sync_runs) AS sync_no,
       TIMESTAMPTZ '2026-04-30 08:00:00+00' AS run_at, available_quantity::BIGINT AS before_qty,
       coalesce(shelf_total, 0) AS after_qty, before_qty <> after_qty AS changed
FROM web_products
LEFT JOIN shelf_totals USING (item_no)
