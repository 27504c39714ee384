SELECT event_id, source_ref, product_code, reason_code, attempt_no, basket_id, outcome, website_showed,
       website_qty_shown, (website_showed <> website_qty_shown) IS TRUE AS values_differ,
       baskets.status AS basket_status, basket_attempts, attempt_position
FROM blocked_checkouts
JOIN stage_checkout_items USING (source_ref)
JOIN bag_attempts USING (basket_id, attempt_no)
LEFT JOIN baskets USING (basket_id)
