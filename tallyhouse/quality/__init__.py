"""Read-only data quality checks for the feeds, catalogue, ledger and queue."""
