WITH steps AS (
    SELECT *,
           lag(status) OVER (PARTITION BY web_order_ref, web_line_no ORDER BY captured_at, progress) AS previous_status
    FROM order_steps
), checked AS (
    SELECT *, unnest(['illegal_step', 'closed_at', 'cancel_reason']) AS violation, unnest([
        concat(previous_status, '>', status) IN (
            '>held', if(store_no = pickup_store_no, 'held>collected', 'held>in_transit'), 'held>cancelled',
            'in_transit>arrived', 'arrived>collected', 'arrived>cancelled'),
        (closed_at IS NOT NULL) = (status IN ('collected', 'cancelled')),
        (cancel_reason IS NOT NULL) = (status = 'cancelled')]) AS kept
    FROM steps
)
SELECT web_order_ref, web_line_no, status, violation, previous_status, captured_at FROM checked WHERE NOT kept
