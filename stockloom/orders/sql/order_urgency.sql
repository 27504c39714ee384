WITH open_orders AS (
    SELECT order_ref, max(pickup_store_code) AS pickup_store_code,
           arg_max(pickup_store, b.pickup_store_code) AS pickup_store, count(*) AS open_lines,
           sum(units)::BIGINT AS units, min(reserved_at) AS reserved_at, max(waiting_minutes) AS waiting_minutes,
           CASE WHEN bool_or(overdue) THEN 0
                WHEN bool_or(line_status = 'waiting to be sent') THEN 1
                WHEN bool_or(line_status = 'in transit') THEN 2
                ELSE 3 END AS urgency
    FROM order_board b
    GROUP BY order_ref
)
SELECT *, row_number() OVER (PARTITION BY pickup_store_code ORDER BY urgency, reserved_at, order_ref) AS queue_position
FROM open_orders
