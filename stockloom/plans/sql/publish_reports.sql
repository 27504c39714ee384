WITH sizes(report, row_count) AS (
    SELECT 'stock_by_store', count(*) FROM stock_by_store
    UNION ALL SELECT 'website_vs_actual', count(*) FROM website_vs_actual
    UNION ALL SELECT 'website_staleness', 1
    UNION ALL SELECT 'last_refresh_changes', count(*) FROM last_refresh_changes
    UNION ALL SELECT 'refresh_history', count(*) FROM refresh_history
    UNION ALL SELECT 'blocked_checkouts', count(*) FROM blocked_checkouts
    UNION ALL SELECT 'daily_sales', count(*) FROM daily_sales
    UNION ALL SELECT 'product_sales', count(*) FROM product_sales
    UNION ALL SELECT 'open_order_lines', count(*) FROM open_order_lines
    UNION ALL SELECT 'stock_reconciliation', count(*) FROM stock_reconciliation
)
SELECT *, (SELECT count(*) FROM load_stock_events) AS last_event_id FROM sizes
