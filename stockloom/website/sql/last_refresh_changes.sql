WITH latest AS (
    SELECT * FROM refresh_ranges ORDER BY sync_id DESC LIMIT 1
), numbers AS (
    SELECT sync_id, store_code, product_code, measure, before_qty, after_qty FROM refresh_store_changes
    UNION ALL
    SELECT sync_id, 'ONLINE', item_no, 'online_available', before_qty, after_qty
    FROM load_refresh_lines
    JOIN latest USING (sync_no)
)
SELECT sync_id, run_at, events_processed, store_code, store_name, product_code, product_name, measure, before_qty,
       after_qty, after_qty - before_qty AS difference,
       row_number() OVER (ORDER BY store_code <> 'ONLINE', abs(after_qty - before_qty) DESC, product_code, store_code,
                                   measure) AS list_position
FROM numbers
JOIN latest USING (sync_id)
JOIN load_dim_store USING (store_code)
JOIN listed_products USING (product_code)
WHERE before_qty <> after_qty
