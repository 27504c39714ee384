WITH latest AS (
    SELECT max(sync_no) AS last_no, epoch_us(max(run_at)) AS last_at, count(*) FILTER (status = 'done') AS recorded
    FROM sync_runs
), ticks AS (
    SELECT *, unnest(range(1, (epoch_us(TIMESTAMPTZ '2026-04-30 08:00:00+00') - last_at) // 180000000 + 1)) AS tick
    FROM latest
), timed AS (
    SELECT *, make_timestamp(last_at + tick * 180000000) AT TIME ZONE 'UTC' AS run_at FROM ticks
), reached AS (
    SELECT *, (SELECT coalesce(max(event_id), 0) FROM load_stock_events WHERE captured_at <= run_at) AS to_event_id
    FROM timed
), runs AS (
    SELECT *, coalesce(lag(to_event_id) OVER (ORDER BY tick), (SELECT max(to_event_id) FROM refresh_ranges), 0)
                  AS from_event_id
    FROM reached
), covered AS (
    SELECT tick, e.* FROM runs JOIN load_stock_events e ON event_id > from_event_id AND event_id <= to_event_id
), levels AS (
    SELECT tick, item_no, available_quantity,
           greatest((SELECT coalesce(sum(in_store_quantity), 0) FROM store_stock s WHERE s.item_no = w.item_no)
                    - (SELECT coalesce(sum(quantity_change), 0) FROM load_stock_events
                       WHERE product_code = w.item_no AND captured_at > run_at), 0) AS after_qty,
           (SELECT coalesce(sum(units), 0) FROM covered c
            WHERE c.tick = r.tick AND product_code = w.item_no AND event_type = 'reservation') AS ordered
    FROM runs r, web_products w
), lines AS (
    SELECT *, if(tick = 1, available_quantity,
                 greatest(lag(after_qty) OVER (PARTITION BY item_no ORDER BY tick) - ordered, 0)) AS before_qty
    FROM levels
), website AS (
    SELECT tick, count(*) FILTER (before_qty <> after_qty) AS changed,
           count(product_code) FILTER (before_qty <> after_qty) AS known_changed,
           sum(before_qty) AS before, sum(after_qty) AS after
    FROM lines
    LEFT JOIN listed_products ON product_code = item_no
    GROUP BY tick
), shelves AS (
    SELECT tick, (sum(quantity_change) <> 0)::INTEGER + (sum(reserved_change) <> 0)::INTEGER AS moved
    FROM covered
    GROUP BY tick, store_code, product_code
)
SELECT (recorded + tick)::INTEGER AS sync_id, last_no + tick AS sync_no, run_at, 'scheduled' AS triggered_by,
       from_event_id, to_event_id, to_event_id - from_event_id AS events_processed,
       coalesce(changed, 0) AS products_changed,
       (coalesce(known_changed, 0) + (SELECT coalesce(sum(moved), 0) FROM shelves s WHERE s.tick = r.tick))::BIGINT
           AS numbers_changed,
       coalesce(before, 0)::BIGINT AS units_before, coalesce(after, 0)::BIGINT AS units_after
FROM runs r
LEFT JOIN website USING (tick)
