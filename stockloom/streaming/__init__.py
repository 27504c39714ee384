"""Structured Streaming jobs. Each watches `<inbox>/<table>` for new Parquet files and updates a set of tables."""
