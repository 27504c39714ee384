SELECT item_no, sum(in_store_quantity)::BIGINT AS shelf_total,
       count(*) FILTER (in_store_quantity > 0) AS stores_in_stock, max(in_store_quantity) AS largest_shelf
FROM store_stock
GROUP BY item_no
