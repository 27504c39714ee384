WITH positions AS (
    SELECT latitude, longitude FROM baskets UNION SELECT latitude, longitude FROM collection_points
), angles AS (
    SELECT latitude, longitude, site.cp_code,
           sin(radians(site.latitude::DOUBLE - latitude) / 2) ^ 2 + cos(radians(site.latitude))
               * cos(radians(latitude)) * sin(radians(site.longitude::DOUBLE - longitude) / 2) ^ 2 AS haversine
    FROM (SELECT *, unnest((SELECT list(p) FROM collection_points p)) AS site FROM positions)
)
SELECT latitude, longitude, cp_code,
       round(2 * 6371 * asin(sqrt(least(haversine, 1))), 2)::DECIMAL(10, 2) AS distance_km
FROM angles
