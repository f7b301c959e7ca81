"""Read-only data quality checks for the feed, loads, stored tables and catalog."""
