WITH records AS (
    SELECT *, greatest(coalesce(units, 0), 0) AS counted,
           min(attempt_no) FILTER (item_result = 'unavailable') OVER (PARTITION BY basket_id) AS first_blocked_attempt
    FROM stage_checkout_items
)
SELECT basket_id, count(DISTINCT attempt_no) AS attempts, first_blocked_attempt,
       sum(if(attempt_no = first_blocked_attempt, counted, 0))::BIGINT AS bag_units,
       sum(if(attempt_no = first_blocked_attempt AND item_result = 'unavailable', counted, 0))::BIGINT AS blocked_units,
       sum(if(attempt_no > first_blocked_attempt AND outcome = 'paid', counted, 0))::BIGINT AS paid_units,
       if(paid_units = 0, 'abandoned', if(paid_units >= bag_units, 'recovered', 'reduced')) AS fate
FROM records
WHERE first_blocked_attempt IS NOT NULL
GROUP BY basket_id, first_blocked_attempt
