SELECT basket_id, item_no, quantity, count(cp_code)::INTEGER AS points_holding,
       coalesce(list(cp_code ORDER BY cp_code) FILTER (cp_code IS NOT NULL), []) AS cp_codes
FROM open_bag_lines
LEFT JOIN line_holders USING (basket_id, item_no)
GROUP BY basket_id, item_no, quantity
