SELECT store_code, row_number() OVER (ORDER BY store_code) AS store_key, store_name, channel, suburb, postcode
FROM (SELECT * FROM physical_stores UNION ALL SELECT 'ONLINE', 'Online', 'online', NULL, NULL)
