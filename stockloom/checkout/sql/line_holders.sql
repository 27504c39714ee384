SELECT basket_id, item_no, cp_code, cp_name
FROM open_bag_lines
JOIN store_stock USING (item_no)
JOIN collection_points USING (store_no)
WHERE in_store_quantity >= quantity
