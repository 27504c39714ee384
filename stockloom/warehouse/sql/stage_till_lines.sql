SELECT format('STORE:receipt {} line {}', sale_no, line_no) AS source_ref,
       'STORE' AS source_system, 'store_sale' AS event_type, sale_no, line_no, store_no AS source_code, item_no,
       quantity::BIGINT AS units, sold_at AS event_ts, captured_at
FROM till_lines
QUALIFY row_number() OVER (PARTITION BY sale_no, line_no ORDER BY captured_at) = 1
