SELECT item_no, description, category, barcode, supplier_id, units_per_carton, title AS web_title,
       item_no IN (SELECT item_no FROM web_products) AS sold_online,
       item_no IN (SELECT item_no FROM item_list) AS on_product_list, added_by, added_at
FROM current_catalogue
LEFT JOIN web_products USING (item_no)
LEFT JOIN item_list USING (item_no)
