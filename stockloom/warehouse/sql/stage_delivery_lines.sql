WITH dockets AS (
    SELECT * FROM delivery_dockets
    QUALIFY row_number() OVER (PARTITION BY supplier_id, supplier_order_no ORDER BY captured_at) = 1
), lines AS (
    SELECT * EXCLUDE (item_nos, cartons), unnest(item_nos) AS item_no, unnest(cartons) AS cartons,
           generate_subscripts(item_nos, 1)::INTEGER AS line_no
    FROM dockets
    WHERE len(item_nos) = len(cartons)
)
SELECT format('SUPPLY:supplier {} order {} line {}', lines.supplier_id, supplier_order_no, line_no) AS source_ref,
       'SUPPLY' AS source_system, 'supplier_delivery' AS event_type, delivery_no, line_no, lines.supplier_id,
       supplier_name, supplier_order_no, location_code AS source_code, item_no, cartons, units_per_carton,
       cartons::BIGINT * units_per_carton AS units, timezone('UTC', delivered_at_utc) AS event_ts, captured_at
FROM lines
LEFT JOIN current_catalogue USING (item_no)
