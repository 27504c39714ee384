SELECT source_code AS cp_code, site_name AS cp_name, store_no, latitude, longitude
FROM store_codes
WHERE source_system = 'ONLINE' AND latitude IS NOT NULL AND longitude IS NOT NULL
