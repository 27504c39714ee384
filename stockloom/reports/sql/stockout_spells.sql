WITH levels AS (
    SELECT *, sum(quantity_change) OVER shelf_order AS shelf, row_number() OVER shelf_order AS place
    FROM load_stock_events
    WINDOW shelf_order AS (PARTITION BY store_code, product_code ORDER BY event_ts, event_id)
), starts AS (
    SELECT *, min(if(shelf > 0, place, NULL)) OVER onward AS end_place,
           min(if(shelf > 0, event_ts, NULL)) OVER onward AS ended_at
    FROM levels
    WINDOW onward AS (PARTITION BY store_code, product_code ORDER BY place DESC)
    QUALIFY shelf <= 0 AND shelf - quantity_change > 0
)
SELECT event_id AS start_event_id, store_code, product_code, event_ts AS started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(event_ts)) // 1000000 AS duration_seconds,
       (SELECT count(*) FROM levels l
        WHERE l.store_code = s.store_code AND l.product_code = s.product_code AND l.event_type = 'checkout_blocked'
          AND l.place > s.place AND (s.end_place IS NULL OR l.place < s.end_place)) AS blocked_items
FROM starts s
