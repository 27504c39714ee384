"""Reports on stock, sales and blocked checkouts. Each takes a `Warehouse`, stored or derived from the extracts."""
