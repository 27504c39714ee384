SELECT DISTINCT sync_no, item_no, run_at, format('ONLINE:sync {} item {}', sync_no, item_no) AS source_ref,
       before_qty::BIGINT AS before_qty, after_qty::BIGINT AS after_qty, before_qty <> after_qty AS changed,
       if(product_code IS NULL, 'skipped', 'loaded') AS load_status,
       if(product_code IS NULL, format('Unknown item {}: not on the warehouse product list', item_no), NULL) AS note
FROM sync_lines
JOIN sync_runs USING (sync_no)
LEFT JOIN listed_products ON product_code = item_no
WHERE status = 'done'
