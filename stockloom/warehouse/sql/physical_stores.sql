SELECT store_code, site_name AS store_name, 'physical' AS channel, suburb, postcode
FROM store_codes
WHERE source_system = 'STORE' AND store_code <> 'ONLINE'
QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY source_code) = 1
