SELECT item_no AS product_code, description AS product_name, category, shelf_price AS unit_price
FROM current_catalogue
JOIN item_list USING (item_no)
