SELECT * FROM web_products WHERE item_no NOT IN (SELECT item_no FROM item_list)
