WITH compared AS (
    SELECT p.*, available_quantity::BIGINT AS online_shown, last_synced_at,
           (SELECT coalesce(sum(quantity_change), 0)::BIGINT FROM load_stock_events e
            WHERE e.product_code = p.product_code) AS actual_in_store
    FROM listed_products p
    JOIN web_products ON item_no = product_code
)
SELECT product_code, product_name, category, online_shown, actual_in_store,
       online_shown - actual_in_store AS overstated_by,
       ['understated - lost sales risk', 'matches', 'overstated - oversell risk'][sign(overstated_by) + 2] AS status,
       last_synced_at AS synced_at,
       row_number() OVER (ORDER BY abs(online_shown - actual_in_store) DESC, product_code) AS gap_rank
FROM compared
