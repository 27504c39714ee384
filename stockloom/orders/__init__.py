"""Click-and-collect orders: lifecycle, current state and store workload."""
