WITH intervals AS (
    SELECT unnest([180, 900, 3600, 21600, 86400]) AS interval_seconds
), blocks AS (
    SELECT event_id, product_code, units, interval_seconds,
           floor(epoch_us(captured_at) / (interval_seconds * 1e6))::BIGINT * interval_seconds * 1000000 AS tick
    FROM (SELECT *, unnest([180, 900, 3600, 21600, 86400]) AS interval_seconds
          FROM load_stock_events WHERE event_type = 'checkout_blocked')
), shown AS (
    SELECT b.event_id, interval_seconds, b.units,
           sum(CASE WHEN epoch_us(e.captured_at) < tick THEN e.quantity_change
                    WHEN e.event_type = 'reservation' AND e.event_id < b.event_id THEN -e.units
                    ELSE 0 END) < b.units AS foreseen
    FROM blocks b
    JOIN load_stock_events e USING (product_code)
    GROUP BY b.event_id, interval_seconds, b.units
)
SELECT interval_seconds, count(event_id) AS blocked_items, count(*) FILTER (foreseen) AS foreseen_items,
       sum(if(foreseen, units, 0))::BIGINT AS foreseen_units
FROM intervals
LEFT JOIN shown USING (interval_seconds)
GROUP BY interval_seconds
