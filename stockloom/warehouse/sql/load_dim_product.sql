WITH first_load AS (
    SELECT item_no, (description, category, shelf_price) AS attributes
    FROM product_changes
    JOIN item_list USING (item_no)
    WHERE greatest(changed_at, added_at) < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY changed_at DESC) = 1
)
SELECT item_no AS product_code, row_number() OVER (ORDER BY attributes IS NULL, item_no) AS product_key,
       description AS product_name, category, shelf_price AS unit_price,
       CASE WHEN attributes IS NULL THEN 'inserted'
            WHEN attributes = (description, category, shelf_price) THEN 'unchanged'
            ELSE 'updated' END AS last_action
FROM current_catalogue
JOIN item_list USING (item_no)
LEFT JOIN first_load USING (item_no)
