"""Data sources and sinks: datasets, stored tables, raw payloads and the price API."""
