SELECT source_ref, source_system, reason,
       MAP {'unknown_item': item_no, 'item_not_in_dimension': item_no, 'unmapped_store': source_code,
            'store_not_in_dimension': store_code, 'unmapped_pickup': pickup_source_code}[reason] AS offending_value,
       note, units, captured_at
FROM validate_staged_records
WHERE load_status = 'rejected'
