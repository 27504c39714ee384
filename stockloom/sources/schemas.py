"""Explicit schemas for all source tables. Schema inference is never used."""

SOURCE_SCHEMAS = {
    "till_lines": """
        sale_no bigint, line_no int, store_no string, till_no int, item_no string, quantity int,
        sold_at timestamp, captured_at timestamp""",
    "delivery_dockets": """
        delivery_no bigint, location_code string, supplier_id string, supplier_name string,
        supplier_order_no string, delivered_at_utc timestamp_ntz, item_nos array<string>, cartons array<int>,
        captured_at timestamp""",
    "reservation_changes": """
        reservation_no bigint, web_order_ref string, web_line_no int, status string, store_no string,
        pickup_store_no string, item_no string, quantity int, reserved_at timestamp, dispatched_at timestamp,
        arrived_at timestamp, closed_at timestamp, cancel_reason string, captured_at timestamp""",
    "checkout_items": """
        attempt_no bigint, basket_id bigint, pickup_cp_code string, attempted_at timestamp, outcome string,
        order_no bigint, item_no string, quantity int, website_qty_shown int, item_result string,
        source_cp_code string, captured_at timestamp""",
    "baskets": """
        basket_id bigint, customer_postcode string, latitude decimal(9,6), longitude decimal(9,6), status string,
        created_at timestamp, checked_out_at timestamp,
        bag_edits array<struct<item_no: string, quantity: int, website_qty_at_add: int, edited_at: timestamp>>""",
    "web_products": """
        item_no string, title string, web_price decimal(10,2), available_quantity int, last_synced_at timestamp""",
    "sync_runs": "sync_no bigint, run_at timestamp, triggered_by string, status string",
    "sync_lines": "sync_no bigint, item_no string, before_qty int, after_qty int",
    "store_stock": """
        store_no string, item_no string, in_store_quantity int, reserved_quantity int, updated_at timestamp""",
    "product_changes": """
        item_no string, changed_at timestamp, barcode string, description string, category string,
        shelf_price decimal(10,2), supplier_id string, gtin14 string, units_per_carton int""",
    "item_list": "item_no string, added_by string, added_at timestamp",
    "store_codes": """
        source_code string, source_system string, store_code string, store_no string, site_name string,
        suburb string, postcode string, latitude decimal(9,6), longitude decimal(9,6)""",
    "cancellation_requests": "request_no bigint, web_order_ref string, reason string, requested_at timestamp",
    "pickup_choices": "basket_id bigint, cp_code string, chosen_at timestamp",
}

# Deduplication key for each change feed, since a record may be delivered more than once.
# The first column is the document number, which generally increases over time.
FEED_KEYS = {
    "till_lines": ("sale_no", "line_no"),
    "delivery_dockets": ("supplier_order_no", "supplier_id"),
    "reservation_changes": ("web_order_ref", "web_line_no", "status"),
    "checkout_items": ("attempt_no", "item_no"),
}
