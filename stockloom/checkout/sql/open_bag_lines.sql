WITH edits AS (
    SELECT basket_id, unnest(bag_edits) AS edit, generate_subscripts(bag_edits, 1) AS place
    FROM baskets
    WHERE status = 'open'
), lines AS (
    SELECT basket_id, edit.item_no AS item_no, edit.quantity AS quantity
    FROM edits
    WHERE edit.item_no IS NOT NULL AND edit.quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basket_id, edit.item_no ORDER BY place DESC) = 1
)
SELECT basket_id, item_no, quantity, available_quantity,
       CASE WHEN available_quantity IS NULL THEN 'not sold online'
            WHEN quantity > available_quantity THEN 'above website number'
            ELSE 'ok' END AS website_check
FROM lines
LEFT JOIN web_products USING (item_no)
WHERE quantity >= 1
