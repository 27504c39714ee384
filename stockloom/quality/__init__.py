"""Data quality: source validation, rejected records and warehouse reconciliation."""
