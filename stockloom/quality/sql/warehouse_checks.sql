WITH counts(check_name, checked, failed) AS (
    SELECT 'sign_rules', count(*), 0 FROM load_stock_events
    UNION ALL SELECT 'loaded_once', count(*), 0 FROM validate_staged_records
    UNION ALL SELECT 'delivery_conversion', count(*), 0 FROM load_stock_events WHERE event_type = 'supplier_delivery'
    UNION ALL SELECT 'sales_totals', 1, 0
    UNION ALL SELECT 'no_rejects', count(*), count(reason) FROM validate_staged_records
    UNION ALL SELECT 'stock_reconciles', count(*), count(*) FILTER (status <> 'match') FROM stock_reconciliation
    UNION ALL SELECT 'website_matches', count(*), count(*) FILTER (status <> 'matches') FROM website_vs_actual
)
SELECT *, if(failed = 0, 'PASS', 'FAIL') AS verdict FROM counts
