WITH pickups AS (
    SELECT basket_id, coalesce(best.cp_code, nearest.cp_code) AS pickup_cp_code
    FROM baskets
    LEFT JOIN (SELECT * FROM pickup_options WHERE option_rank = 1) best USING (basket_id)
    LEFT JOIN (SELECT * FROM pickup_distances WHERE nearness = 1) nearest USING (customer_postcode, latitude, longitude)
), suppliers AS (
    SELECT basket_id, item_no, h.cp_code AS source_cp_code
    FROM line_holders h
    JOIN pickups USING (basket_id)
    JOIN collection_points p ON p.cp_code = pickup_cp_code
    JOIN point_distances d ON d.latitude = p.latitude AND d.longitude = p.longitude AND d.cp_code = h.cp_code
    QUALIFY row_number() OVER (PARTITION BY basket_id, item_no
                               ORDER BY h.cp_code <> pickup_cp_code, distance_km, h.cp_code) = 1
)
SELECT basket_id, item_no, quantity, pickup_cp_code, source_cp_code,
       if(source_cp_code IS NULL, 'unavailable', 'available') AS item_result,
       source_cp_code <> pickup_cp_code AS is_transfer,
       if(bool_or(source_cp_code IS NULL) OVER (PARTITION BY basket_id), 'blocked', 'paid') AS outcome
FROM open_bag_lines
JOIN pickups USING (basket_id)
LEFT JOIN suppliers USING (basket_id, item_no)
