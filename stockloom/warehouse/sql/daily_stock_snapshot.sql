WITH days AS (
    SELECT DATE '2026-02-01' + number::INTEGER AS full_date FROM range(89) numbers(number)
)
SELECT full_date, store_code, product_code, sum(quantity_change)::BIGINT AS in_store_quantity,
       sum(reserved_change)::BIGINT AS reserved_quantity, count(*) FILTER (business_date = full_date) AS event_count
FROM days
JOIN load_stock_events ON business_date <= full_date
GROUP BY ALL
