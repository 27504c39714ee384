SELECT * FROM product_changes
QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY changed_at DESC) = 1
