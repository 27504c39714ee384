WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM product_changes WHERE item_no IN (SELECT item_no FROM item_list))
    QUALIFY (description, category, shelf_price) IS DISTINCT FROM
            lag((description, category, shelf_price)) OVER (PARTITION BY item_no ORDER BY changed_at)
)
SELECT item_no AS product_code, (row_number() OVER edits)::INTEGER AS version_no, description AS product_name,
       category, shelf_price AS unit_price, changed_at AS valid_from, lead(changed_at) OVER edits AS valid_to,
       lead(changed_at) OVER edits IS NULL AS is_current
FROM starts
WINDOW edits AS (PARTITION BY item_no ORDER BY changed_at)
