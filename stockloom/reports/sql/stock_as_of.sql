WITH timed AS (
    SELECT *, event_ts < TIMESTAMPTZ '2026-03-31 13:00:00+00' AS happened,
           captured_at < TIMESTAMPTZ '2026-03-31 13:00:00+00' AS known
    FROM load_stock_events
)
SELECT store_code, product_code,
       sum(if(happened, quantity_change, 0))::BIGINT AS in_store_quantity,
       sum(if(happened, reserved_change, 0))::BIGINT AS reserved_quantity,
       sum(if(known, quantity_change, 0))::BIGINT AS in_store_known,
       sum(if(known, reserved_change, 0))::BIGINT AS reserved_known,
       in_store_quantity <> in_store_known OR reserved_quantity <> reserved_known AS restated
FROM timed
WHERE happened OR known
GROUP BY store_code, product_code
