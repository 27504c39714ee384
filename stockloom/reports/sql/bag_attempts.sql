SELECT basket_id, attempt_no, min(event_ts) AS attempted_at, count(*) AS items,
       count(*) FILTER (item_result = 'unavailable') AS items_unavailable, bool_or(outcome = 'paid') IS TRUE AS paid,
       row_number() OVER (PARTITION BY basket_id ORDER BY attempt_no) AS attempt_position,
       count(*) OVER (PARTITION BY basket_id) AS basket_attempts
FROM stage_checkout_items
GROUP BY basket_id, attempt_no
