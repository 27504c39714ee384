SELECT *, status = 'arrived' OR (status = 'held' AND (store_no = pickup_store_no) IS TRUE) AS ready
FROM merge_reservations
WHERE status IN ('held', 'in_transit', 'arrived')
