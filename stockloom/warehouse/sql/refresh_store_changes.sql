WITH touched AS (
    SELECT DISTINCT sync_id, from_event_id, to_event_id, store_code, product_code
    FROM refresh_ranges
    JOIN load_stock_events ON event_id > from_event_id AND event_id <= to_event_id
), moves AS (
    SELECT event_id, store_code, product_code, unnest(['in_store', 'reserved']) AS measure,
           unnest([quantity_change, reserved_change]) AS moved
    FROM load_stock_events
), levels AS (
    SELECT sync_id, store_code, product_code, measure,
           sum(if(event_id <= from_event_id, moved, 0))::BIGINT AS before_qty,
           sum(if(event_id <= to_event_id, moved, 0))::BIGINT AS after_qty
    FROM touched
    JOIN moves USING (store_code, product_code)
    GROUP BY ALL
)
SELECT *, before_qty <> after_qty AS changed
FROM levels
WHERE NOT (measure = 'reserved' AND before_qty = 0 AND after_qty = 0)
