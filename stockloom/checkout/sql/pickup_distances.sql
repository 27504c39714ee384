SELECT customer_postcode, latitude, longitude, cp_code, distance_km,
       (row_number() OVER (PARTITION BY customer_postcode, latitude, longitude ORDER BY distance_km, cp_code))::INTEGER
           AS nearness,
       count(*) AS bags
FROM baskets
JOIN point_distances USING (latitude, longitude)
GROUP BY customer_postcode, latitude, longitude, cp_code, distance_km
