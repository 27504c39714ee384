WITH bags AS (
    SELECT basket_id, count(*) FILTER (points_holding > 0) AS obtainable,
           count(*) FILTER (points_holding = 0) AS unobtainable
    FROM stores_with_stock
    GROUP BY basket_id
), held AS (
    SELECT basket_id, cp_code, cp_name, count(*) AS here FROM line_holders GROUP BY ALL
)
SELECT basket_id, cp_code, cp_name,
       (row_number() OVER (PARTITION BY basket_id ORDER BY here DESC, distance_km, cp_code))::INTEGER AS option_rank,
       distance_km, here::INTEGER AS items_here, (obtainable - here)::INTEGER AS items_transferred,
       unobtainable::INTEGER AS items_unavailable
FROM held
JOIN bags USING (basket_id)
JOIN baskets USING (basket_id)
JOIN point_distances USING (latitude, longitude, cp_code)
