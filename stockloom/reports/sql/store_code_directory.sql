SELECT store_code, store_name, max(if(source_system = 'STORE', source_code, NULL)) AS store_no,
       max(if(source_system = 'SUPPLY', source_code, NULL)) AS location_code,
       max(if(source_system = 'ONLINE', source_code, NULL)) AS cp_code
FROM physical_stores
JOIN store_codes USING (store_code)
GROUP BY store_code, store_name
