WITH intervals AS (
    SELECT to_timestamp((floor(epoch_us(captured_at) / 180e6) + 1) * 180) AS refresh_at, product_code,
           count(*) AS event_count, sum(quantity_change) AS moved
    FROM load_stock_events
    WHERE product_code IN (SELECT item_no FROM web_products)
    GROUP BY ALL
), levels AS (
    SELECT *, (sum(moved) OVER (PARTITION BY product_code ORDER BY refresh_at))::BIGINT AS after_qty FROM intervals
)
SELECT refresh_at, product_code, event_count,
       lag(after_qty, 1, 0) OVER (PARTITION BY product_code ORDER BY refresh_at) AS previous_qty, after_qty,
       previous_qty <> after_qty AS changed
FROM levels
