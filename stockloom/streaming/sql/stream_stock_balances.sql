SELECT *, in_store_quantity <= 2 AS low_stock FROM shelf_balances
