SELECT row_number() OVER (ORDER BY event_ts DESC, event_id DESC) AS list_position, count(*) OVER () AS total_rows,
       event_id, event_ts, event_type, event_label, product_code, quantity_change, reserved_change, source_document,
       from_store_code
FROM event_history
WHERE store_code = 'S21' AND business_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
QUALIFY list_position BETWEEN 51 AND 100
