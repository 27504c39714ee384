SELECT format('STORE:order {} line {} {}', web_order_ref, web_line_no, status) AS source_ref,
       'STORE' AS source_system,
       MAP {'held': 'reservation', 'in_transit': 'transfer_out', 'arrived': 'transfer_in',
            'collected': 'collection', 'cancelled': 'cancellation'}[status] AS event_type,
       reservation_no, web_order_ref AS order_ref, web_line_no, status,
       if(status IN ('arrived', 'collected') OR (status = 'cancelled' AND arrived_at IS NOT NULL),
          pickup_store_no, store_no) AS source_code,
       pickup_store_no AS pickup_source_code, item_no, quantity::BIGINT AS units,
       MAP {'held': reserved_at, 'in_transit': dispatched_at, 'arrived': arrived_at,
            'collected': closed_at, 'cancelled': closed_at}[status] AS event_ts,
       captured_at
FROM reservation_changes
QUALIFY row_number() OVER (PARTITION BY web_order_ref, web_line_no, status ORDER BY captured_at) = 1
