SELECT web_order_ref, count(*) AS open_lines, count(*) FILTER (ready) AS lines_ready, bool_and(ready) AS order_ready,
       if(order_ready, max(coalesce(arrived_at, reserved_at)), NULL) AS ready_at,
       count(*) FILTER (status = 'in_transit') AS lines_in_transit,
       (ready_at < TIMESTAMPTZ '2026-04-27 08:00:00+00') IS TRUE AS overdue
FROM open_reservations
GROUP BY web_order_ref
