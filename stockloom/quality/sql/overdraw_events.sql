WITH levels AS (
    SELECT event_id, source_ref, e.event_type, sale_no, store_code, product_code, e.units,
           (sum(quantity_change) OVER (PARTITION BY store_code, product_code ORDER BY event_id))::BIGINT AS shelf_after,
           quantity_change < 0 AND shelf_after < 0 AS overdrawn
    FROM load_stock_events e
    LEFT JOIN stage_till_lines USING (source_ref)
)
SELECT * FROM levels WHERE overdrawn OR sale_no IN (SELECT sale_no FROM levels WHERE overdrawn)
