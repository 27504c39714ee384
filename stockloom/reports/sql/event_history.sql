SELECT event_id, e.event_ts, business_date, e.event_type,
       MAP {'store_sale': 'In-store sale', 'supplier_delivery': 'Supplier delivery',
            'reservation': 'Held for online order', 'transfer_out': 'Sent to pickup store',
            'transfer_in': 'Arrived at pickup store', 'collection': 'Collected by customer',
            'cancellation': 'Order cancelled', 'checkout_blocked': 'Checkout blocked'}[e.event_type] AS event_label,
       store_code, product_code, quantity_change, reserved_change, order_ref,
       coalesce('Receipt ' || sale_no, supplier_order_no) AS source_document, supplier_name,
       (SELECT arg_max(sent.store_code, (sent.event_ts, sent.event_id)) FROM load_stock_events sent
        WHERE e.event_type = 'transfer_in' AND sent.event_type = 'transfer_out'
          AND sent.order_ref = e.order_ref AND sent.product_code = e.product_code) AS from_store_code
FROM load_stock_events e
LEFT JOIN stage_till_lines USING (source_ref)
LEFT JOIN stage_delivery_lines USING (source_ref)
